"""Detect hardcoded secrets: literals assigned to sensitive names in source code and config files.

A single lenient lexer covers the syntax common to Python, JavaScript, Java, Go, C, Ruby, shell, JSON,
YAML, TOML, INI, Dockerfiles and XML. It recognizes ``name <operator> expression``, where the expression
consists of literals and names, optionally joined by ``+`` or ``or``, and skips everything else.
Setters, command-line flags and name/value records are also treated as assignments.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

# Confidence that a name with the given suffix holds a secret.
SENSITIVITY = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "secretkey": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.9,
    "pass": 0.8,
    "auth": 0.6,
    "key": 0.55,
}
# Trailing words that are ignored when scoring a name.
NEUTRAL_SUFFIXES = {
    "value",
    "string",
    "str",
    "text",
    "base",
    "hex",
    "prod",
    "dev",
    "test",
    "old",
    "new",
}
# Calls that only wrap or decode their argument.
WRAPPERS = {
    "str",
    "bytes",
    "String",
    "SecretStr",
    "Some",
    "atob",
    "b64decode",
    "base64.b64decode",
    "Buffer.from",
}

_PLACEHOLDER = re.compile(
    r"<.*>|\{.*\}|\$\{?\w+\}?|%\(?\w+\)?[s%]?|\[.*\]|(?i:change_?me|your[_ -].*|todo|none|null)"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TOKEN = re.compile(
    r"""
      (?<![\w\\])[bfru]{0,2}(?:
          (?P<fence>\"\"\"|'''|`)(?P<lines>(?:\\.|(?!(?P=fence))[^\\])*+)(?P=fence)
        | (?P<quote>["'])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      )
    | <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<\n]++)</(?P=tag)>
    | (?<=:[ ])[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++)(?P<block>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    | (?P<directive>
          ^[ \t]*+(?:\#define|ENV|ARG|setenv)[ \t]++(?P<defined>\w++)[ \t]++(?!=)
        | (?:var|const)[ \t]++(?P<declared>\w++)[ \t]++string[ \t]*+=
        | (?<![\w-])--(?P<flag>[A-Za-z][\w-]*+)[ ]++(?=[\w"'$])(?![\w.-]++[ ]*+[=:])
      )
    | \$\{?(?P<variable>[A-Za-z_]\w*+)\}?
    | (?P<comparison>[=!<>]==?|::|://)
    | (?P<assign>
          # In ``name: type = value`` and ``name[size] = value`` the name is assigned.
          :[ \t]*+&?(?:'static[ ])?[A-Za-z_][\w.]*+(?:\[[\w, ]*+\]|<\w++>|\?|[ ]\|[ ]\w++)?[ \t]*+=(?=[ \t]*+[\w"'`($])
        | (?<=\w)\[\d*+\][ \t]*+=(?!=)
        | :=|=>|\+=|[=:]
      )
    | (?P<join>\|\||\?\?|\bor\b|\+)
    | (?P<word>[\w@](?:[\w@./+~*%^&\#?$-]|!(?!=))*+)
    | (?P<other>[^ \t\r\]])
    """,
    re.VERBOSE | re.MULTILINE,
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_INTERPOLATED = re.compile(r"[${]\{?([A-Za-z_]\w*)")
_IDENTIFIER = re.compile(r"[A-Za-z_.]+")
_LINE = re.compile(r".+")
_SETTER = re.compile(r"(?:\A|\.)[sS]et[A-Z_]\w*+\Z")
_OPERANDS = ("string", "word", "variable")
_STATEMENT_ENDS = ("", "\n", ";")


class Token(NamedTuple):
    """A lexer token. The span of a string token excludes its delimiters."""

    kind: str
    text: str
    start: int
    end: int

    @property
    def shape(self) -> str:
        """The terminal symbol the parser matches on: the text for punctuation, otherwise the token kind."""
        return self.text if self.kind == "other" else self.kind


class Assignment(NamedTuple):
    """An assignment target and the string, word and variable tokens on its right-hand side."""

    name: str
    operands: list[Token]


class Finding(NamedTuple):
    """A value assigned to a sensitive name, either directly (``literal``) or through other names (``constant``).

    ``lead`` is the number of prefix characters that a pattern matched before the value.
    """

    kind: str
    start: int
    end: int
    score: float
    lead: int = 0


def tokenize(text: str, start: int, end: int) -> Iterator[Token]:
    """Tokenize ``text[start:end]``, normalizing XML elements, flags and directives like ``#define`` to assignments."""
    for match in _TOKEN.finditer(text, start, end):
        kind = match.lastgroup
        if (
            name := match["tag"]
            or match["defined"]
            or match["declared"]
            or match["flag"]
        ):
            yield Token("word", name, match.start(), match.start())
            yield Token("assign", "=", match.start(), match.start())
        if kind != "directive":
            yield Token(
                "string" if kind in ("lines", "content") else kind,
                match[kind],
                *match.span(kind),
            )


def _parse_expression(tokens: list[Token], pos: int) -> tuple[list[Token], int]:
    """Parse the expression starting at ``pos`` and return its operands and the next token position.

    An expression continues across a newline inside parentheses, or after a ``+`` or a backslash.
    """
    if tokens[pos].kind == "block":
        return [tokens[pos]._replace(kind="string")], pos + 1
    operands, depth, expects_operand = [], 0, True
    while True:
        prev_token, token, next_token = tokens[pos - 1 : pos + 2]
        if token.shape == "(" and expects_operand:
            depth += 1
        elif token.shape == ")" and depth:
            depth, expects_operand = depth - 1, False
        elif token.shape == "join":
            expects_operand = True
        elif token.shape in _OPERANDS and next_token.shape in ("(", "["):
            if not (expects_operand and token.text in WRAPPERS):
                return operands, pos
        elif token.shape in _OPERANDS and (
            expects_operand or (depth and token.shape == "string")
        ):
            operands.append(token)
            expects_operand = False
        elif token.shape != "\\" and not (
            token.shape == "\n" and (depth or prev_token.shape in ("join", "\\"))
        ):
            return operands, pos
        pos += 1


def _parse_tuple_unpacking(tokens: list[Token], last_pos: int) -> list[Assignment]:
    """Parse a statement like ``a, b = 1, 2`` whose last target is at ``last_pos``. Return ``[]`` if there is no match."""
    first_pos = last_pos
    while tokens[first_pos - 1].shape == "," and tokens[first_pos - 2].shape == "word":
        first_pos -= 2
    if first_pos == last_pos or tokens[first_pos - 1].shape not in _STATEMENT_ENDS:
        return []
    assignments, pos = [], last_pos + 1
    for target in tokens[first_pos : last_pos + 1 : 2]:
        if assignments and tokens[pos].shape != ",":
            return []
        operands, pos = _parse_expression(tokens, pos + 1)
        assignments.append(Assignment(target.text, operands))
    return assignments if tokens[pos].shape in _STATEMENT_ENDS else []


def _parse_assignments_at(tokens: list[Token], pos: int) -> list[Assignment]:
    """Parse any assignments for the name or call at ``pos``."""
    target, operator = tokens[pos : pos + 2]
    if operator.shape == "assign":
        self_ref = [target._replace(kind="variable")] if operator.text == "+=" else []
        return _parse_tuple_unpacking(tokens, pos) or [
            Assignment(target.text, self_ref + _parse_expression(tokens, pos + 2)[0])
        ]
    if (target.shape, operator.shape) != ("word", "("):
        return []
    name, comma, value = tokens[pos + 2 : pos + 5]
    if (name.shape, comma.shape, value.shape) == ("string", ",", "string"):
        # For calls like ``getenv("NAME", "value")``, score the value as a bare word so a second name is not flagged.
        return [Assignment(name.text, [value._replace(kind="word")])]
    return (
        [Assignment(target.text, _parse_expression(tokens, pos + 1)[0])]
        if _SETTER.search(target.text)
        else []
    )


def _iter_assignments(text: str, start: int, end: int) -> Iterator[Assignment]:
    tokens = [*tokenize(text, start, end), *[Token("other", "", end, end)] * 4]
    for pos, token in enumerate(tokens):
        # Connection strings, fenced code and YAML block lines can contain nested assignments.
        if token.kind == "string" and ("=" in token.text or ":" in token.text):
            yield from _iter_assignments(text, token.start, token.end)
        elif token.kind == "block":
            for line in _LINE.finditer(text, token.start, token.end):
                yield from _iter_assignments(text, *line.span())
        if token.kind in _OPERANDS:
            yield from _parse_assignments_at(tokens, pos)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in order, followed by any URL passwords. Function names are not operands.

    A ``name`` or ``key`` immediately followed by a ``value``, as in settings lists, is merged into one assignment.
    """
    parsed = []
    for name, operands in _iter_assignments(text, 0, len(text)):
        is_kv_pair = (
            name.lower() == "value"
            and parsed
            and parsed[-1].name.lower() in ("name", "key")
        )
        parsed.append(
            Assignment(
                (
                    parsed.pop().operands[0].text
                    if is_kv_pair and parsed[-1].operands
                    else name
                ),
                operands,
            )
        )
    url_passwords = (
        Token("string", match[1], *match.span(1))
        for match in _URL_PASSWORD.finditer(text)
    )
    return parsed + [
        Assignment("url password", [password]) for password in url_passwords
    ]


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name is to hold a secret, e.g. 1 for ``dbPassword``, 0 for ``password_file``."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in NEUTRAL_SUFFIXES:
        words.pop()
    suffix = "".join(words[-2:])
    suffix_weights = (
        weight
        for keyword, weight in SENSITIVITY.items()
        if len(keyword) > 4 and suffix.endswith(keyword)
    )
    return max(SENSITIVITY.get(words[-1], 0.0), *suffix_weights, 0.0) if words else 0.0


def secret_likelihood(literal: Token) -> float:
    """Score from 0 to 1 how likely a literal is to be a secret rather than a placeholder, word or identifier."""
    value, words = literal.text, literal.text.split()
    is_prose = len(words) > 4 and all(len(word) < 20 for word in words)
    if (
        len(value) < 4
        or len(set(value)) < 3
        or is_prose
        or _PLACEHOLDER.fullmatch(value)
    ):
        return 0.0
    entropy_bits = -sum(
        count * log2(count / len(value)) for count in Counter(value).values()
    )
    if literal.kind == "string":
        return min(1.0, 0.5 + entropy_bits / 160)
    is_identifier = _IDENTIFIER.fullmatch(value) or value.rstrip(".!?").isalpha()
    changes_case_often = (
        len(value) >= 16 and len(_NAME_WORD.findall(value)) > len(value) / 3.5
    )
    return (
        0.0
        if is_identifier and not changes_case_often
        else min(1.0, 0.35 + entropy_bits / 100)
    )


def find_secret_literals(text: str, min_score: float) -> list[Finding]:
    """Find literals whose `secret_likelihood` times their target's `name_sensitivity` is at least ``min_score``.

    A name in an expression resolves to its most recent assignment or, failing that, to a later one,
    since config files allow forward references. Sensitivity propagates backward along these
    references, and each assignment is visited once.
    """
    assignments = parse_assignments(text)
    first_def = {
        assignment.name.rpartition(".")[2]: idx
        for idx, assignment in reversed(list(enumerate(assignments)))
    }
    latest_def = {}
    dependencies = defaultdict(list)
    literals = defaultdict(list)
    for idx, (name, operands) in enumerate(assignments):
        for operand in operands:
            is_string = operand.kind == "string"
            refs = (
                _INTERPOLATED.findall(operand.text)
                if is_string
                else [operand.text.rpartition(".")[2]]
            )
            resolved = [
                latest_def.get(ref, first_def[ref])
                for ref in refs
                if ref and ref in first_def
            ]
            dependencies[idx] += resolved
            if not resolved and operand.kind != "variable":
                literals[idx].append(operand)
        latest_def[name.rpartition(".")[2]] = idx

    findings, visited = {}, set()
    weights = [name_sensitivity(assignment.name) for assignment in assignments]
    for target in sorted(
        filter(weights.__getitem__, range(len(assignments))),
        key=weights.__getitem__,
        reverse=True,
    ):
        stack = [target]
        while stack:
            if (idx := stack.pop()) in visited:
                continue
            visited.add(idx)
            stack += dependencies[idx]
            kind = "literal" if weights[idx] == weights[target] else "constant"
            for literal in literals[idx]:
                if (score := weights[target] * secret_likelihood(literal)) >= min_score:
                    findings.setdefault(
                        literal.start, Finding(kind, literal.start, literal.end, score)
                    )
    return list(findings.values())
