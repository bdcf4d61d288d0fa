"""Test secret detection and redaction. All credentials in this file are fake."""

import time

import pytest

from airledger.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.checks import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import make_documents, with_conflicting_columns

# Fake credentials for testing.
ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2


def get_findings(text):
    return [
        (finding.kind, text[finding.start : finding.end]) for finding in scan_text(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_KEY': 'abc.12", [("assign", "abc.12")]),
        (f'token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"x{ACCESS}y {ACCESS[:-1]} {HEX[:23]}", [("access", ACCESS)]),
        ("token:token:abcdefg", []),
        ("paſſword=abcdefg", []),
        ('password = "a b!c-9#Z"', [("literal", "a b!c-9#Z")]),
        ("config['db_pwd'] = 'Zq8!vv-made-up'", [("literal", "Zq8!vv-made-up")]),
        ('passphrase: str = "five blue tin owls"', [("literal", "five blue tin owls")]),
        ("<privateKey>Qx7-made-up</privateKey>", [("literal", "Qx7-made-up")]),
        ('#define ADMIN_PWD "n0t!real"', [("literal", "n0t!real")]),
        ("export DB_PWD=n0t@real!77", [("literal", "n0t@real!77")]),
        ('DB_PASS = "n0t!real"', [("literal", "n0t!real")]),
        ("signing_key: mAdEuPqXzKwVrTnYbLsJ", [("literal", "mAdEuPqXzKwVrTnYbLsJ")]),
        ("postgres://app:n0t!real@db.example/main", [("literal", "n0t!real")]),
        ('url = "postgres://app:n0t!real@db.example/main"', [("literal", "n0t!real")]),
        (
            'getenv("API_KEY", "Zq8!made-up"); select("password", "user_name")',
            [("literal", "Zq8!made-up")],
        ),
        ('private_key = """made up\nZq8Xw3"""', [("literal", "made up\nZq8Xw3")]),
        (
            "Run:\n```python\nseed = 'Zq8!made'\npwd = seed\n```",
            [("constant", "Zq8!made")],
        ),
        ('dsn = "Server=db;Pwd=n0t!real#77;Port=1"', [("literal", "n0t!real#77")]),
        (
            'a = "Zq8!made"\nb = a\npassword = b + "-up#1"',
            [("constant", "Zq8!made"), ("literal", "-up#1")],
        ),
        ('a = "Zq8!stale"\na = "Zq8!fresh"\nself.pwd = a', [("constant", "Zq8!fresh")]),
        ('secret: "${SEED}"\nSEED: "Zq8!later"', [("constant", "Zq8!later")]),
        ('var pwd string = "n0t!real"', [("literal", "n0t!real")]),
        ('char pwd[32] = "n0t!real";', [("literal", "n0t!real")]),
        ('const PWD: &\'static str = "n0t!real";', [("literal", "n0t!real")]),
        ('pwd: Optional[str] = "n0t!real"', [("literal", "n0t!real")]),
        ('pwd: str | None = "n0t!real"', [("literal", "n0t!real")]),
        (
            'a = "Zq8!made"\na += "-up#1"\npwd = a',
            [("constant", "Zq8!made"), ("constant", "-up#1")],
        ),
        (
            'pwd = (\n  "Zq8!made"\n  "-up#1"\n)\n"Zq8!other"',
            [("literal", "Zq8!made"), ("literal", "-up#1")],
        ),
        (
            'pwd = \\\n  "Zq8!made" +\n  "-up#1"',
            [("literal", "Zq8!made"), ("literal", "-up#1")],
        ),
        ('pwd = SecretStr("n0t!real")', [("literal", "n0t!real")]),
        ('user, pwd = "Zq8!user", "n0t!real"', [("literal", "n0t!real")]),
        ('connect(\n  host, pwd="n0t!real", port=1)', [("literal", "n0t!real")]),
        ('a = "Zq8!made"; source.setPassword(a);', [("constant", "Zq8!made")]),
        ("login --user app --db-password n0t!real", [("literal", "n0t!real")]),
        ("- name: DB_PASSWORD\n  value: n0t!real", [("literal", "n0t!real")]),
        (
            '<add key="spring.datasource.hikari.password" value="n0t!real"/>',
            [("literal", "n0t!real")],
        ),
        (
            "<name>store.secret</name>\n<value>n0t!real</value>",
            [("literal", "n0t!real")],
        ),
        (
            "tls:\n  private_key: |\n    Zq8made\n    up/Xw3\n  port: 1",
            [("literal", "Zq8made\n    up/Xw3")],
        ),
    ],
)
def test_detects_secrets(text, expected):
    assert get_findings(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "The key: patience. It's no secret, and that's the token of it. Mountain pass: 2757m",
        'password_file = "/etc/app/pw.txt"\nsort_key = "created_at"\nmonkey = "Zq8!made-up"',
        'pwd = "<your password>"\npwd = "********"\npwd = read("a1!b2")\npwd == "Zq8!made"',
        'greeting = "Zq8!made-up"\npwd = other\nother = pwd',
        '- name: GREETING\n  value: Zq8!made-up\npwd:\n"Zq8!made-up"',
        'resetPassword("Zq8!user"); token[kind] = "Zq8!made-up"; login --password --verbose',
        'pwd, user = read(), "Zq8!user"',
    ],
)
def test_clean_texts_have_no_findings(text):
    assert get_findings(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "\\'",
        "a=b+",
        '"',
        "<a>",
        "://a:",
        "token:",
        "pwd=pwd\n",
        "a,",
        "a=(",
        "set_a(",
        ": |\n ",
        ":a[",
        "--a",
        "pwd+=a\n",
    ],
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    scan_text(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "é " * 300_000 + ACCESS
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, f"token={HEX} end"),
        (3, f"token={HEX} end"),
        (4, "the key"),
    ]
    df = with_conflicting_columns(make_documents(spark, rows))
    spans = sorted(
        (row.doc_id or 0, [span[:3] for span in row.secrets])
        for row in find_secrets(df).collect()
    )
    overlapping = [("assign", 6, 38), ("hex", 6, 38)]
    assert spans == [
        (0, [("access", 600_000, 600_020)]),
        (1, []),
        (2, []),
        (3, overlapping),
        (3, overlapping),
        (4, []),
    ]
    redacted_df = redact_secrets(df)
    assert redacted_df.columns == df.columns and "Exchange" not in get_physical_plan(
        redacted_df
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        *[(None, long_text.replace(ACCESS, "<SECRET>")), (1, None), (2, "")],
        *[(3, "token=<SECRET> end"), (3, "token=<SECRET> end"), (4, "the key")],
    ]
    assert find_secrets(make_documents(spark, [])).collect() == []
