"""Task-local search for the best rebooking options in one timetable tile.

Times are in seconds since the start of the cancelled flights' scheduled departure day.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from airledger.functions.clock import DAY, MINUTE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SECONDS = 2 * DAY
_UNREACHABLE = 2**62
_STOPS_AT_ONCE = 500_000


class _Timetable:
    """Index of the earliest arrival per route and departure second, over integer-encoded airports."""

    def __init__(
        self,
        origin: np.ndarray,
        dest: np.ndarray,
        leaves: np.ndarray,
        arrivals: np.ndarray,
        airports: int,
    ):
        self._airports = airports
        self._routes, route_idx = np.unique(
            origin * airports + dest, return_inverse=True
        )
        self._slots, slot_idx = np.unique(
            route_idx * _SECONDS + leaves, return_inverse=True
        )
        self._lands = np.full(len(self._slots), _UNREACHABLE)
        np.minimum.at(self._lands, slot_idx, arrivals)

    def stops(
        self, origin: np.ndarray, dest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat adjacency list of airports, and the offset and length of each journey's candidate stops.

        Candidates are the origin's outbound neighbours or the destination's inbound neighbours, whichever are fewer.
        """
        sources, targets = np.divmod(self._routes, self._airports)
        nodes = np.concatenate([sources, targets + self._airports])
        degrees = np.bincount(nodes, minlength=2 * self._airports)
        search_node = np.where(
            degrees[origin] <= degrees[dest + self._airports],
            origin,
            dest + self._airports,
        )
        adjacency = np.concatenate([targets, sources])[np.argsort(nodes)]
        return (
            adjacency,
            (np.cumsum(degrees) - degrees)[search_node],
            degrees[search_node],
        )

    def first_landing(
        self,
        origin: np.ndarray,
        dest: np.ndarray,
        min_dep: np.ndarray,
        max_dep: np.ndarray,
    ) -> np.ndarray:
        """Return each route's earliest arrival among flights departing from ``min_dep`` to ``max_dep``, inclusive."""
        route_keys = origin * self._airports + dest
        route_idx = np.searchsorted(self._routes, route_keys).clip(
            max=len(self._routes) - 1
        )
        start = np.searchsorted(
            self._slots, route_idx * _SECONDS + min_dep.clip(0, _SECONDS)
        )
        end = np.searchsorted(self._slots, route_idx * _SECONDS + max_dep, "right")
        count = np.where(self._routes[route_idx] == route_keys, end - start, 0)
        # Sparse table range minimum query: ``window_min`` holds the minimum of every window of ``width`` flights.
        # Each range is covered by the two widest windows that fit in it.
        earliest = np.full(len(route_keys), _UNREACHABLE)
        window_min = self._lands
        width = 1
        while (active := np.flatnonzero(count >= width)).size:
            earliest[active] = np.minimum(
                window_min[start[active]], window_min[end[active] - width]
            )
            window_min = np.minimum(window_min[:-width], window_min[width:])
            width = 2 * width
        return earliest


def find_best_rebookings(
    requests: pa.Table, flights: pa.Table, connection_seconds: int
) -> pa.Table:
    """Return the requests that can be rebooked, with the ``legs``, ``via`` and ``arrival`` of their best itinerary."""
    codes = [
        table[endpoint]
        for table in (requests, flights)
        for endpoint in ("Origin", "Dest")
    ]
    airports = pc.unique(
        pa.chunked_array(
            [chunk for column in codes for chunk in column.chunks], codes[0].type
        )
    ).sort()
    arrival = np.full(len(requests), _UNREACHABLE)
    via = np.full(len(requests), -1)
    if len(requests) and len(flights):
        origin, dest, *route = (
            pc.index_in(column, airports).to_numpy().astype(np.int64)
            for column in codes
        )
        leaves, minutes = (
            flights[name].to_numpy().astype(np.int64) for name in ("leaves", "minutes")
        )
        timetable = _Timetable(*route, leaves, leaves + minutes * MINUTE, len(airports))
        min_dep = requests["leaves"].to_numpy().astype(np.int64)
        arrival = timetable.first_landing(origin, dest, min_dep, min_dep + DAY)

        adjacency, offsets, counts = timetable.stops(origin, dest)
        ends = np.cumsum(counts)
        for batch_start in range(0, ends[-1], _STOPS_AT_ONCE):
            candidate_idx = np.arange(
                batch_start, min(batch_start + _STOPS_AT_ONCE, ends[-1])
            )
            req_idx = np.searchsorted(ends, candidate_idx, "right")
            stop = adjacency[offsets[req_idx] + ends[req_idx] - 1 - candidate_idx]
            max_dep = min_dep[req_idx] + DAY
            min_onward_dep = (
                timetable.first_landing(
                    origin[req_idx], stop, min_dep[req_idx], max_dep
                )
                + connection_seconds
            )
            via_arrival = timetable.first_landing(
                stop, dest[req_idx], min_onward_dep, max_dep
            )
            # Direct flights have via = -1, so they take precedence on ties.
            improved = np.flatnonzero(
                (via_arrival < arrival[req_idx])
                | ((via_arrival == arrival[req_idx]) & (stop < via[req_idx]))
            )
            ranked = improved[np.lexsort((stop[improved], via_arrival[improved]))]
            best = ranked[np.unique(req_idx[ranked], return_index=True)[1]]
            arrival[req_idx[best]], via[req_idx[best]] = via_arrival[best], stop[best]

    rebookings = requests.append_column(
        "legs", pa.array(np.where(via < 0, 1, 2), pa.int32())
    )
    rebookings = rebookings.append_column(
        "via", airports.take(pa.array(via, mask=via < 0))
    )
    return rebookings.append_column("arrival", pa.array(arrival)).filter(
        pa.array(arrival < _UNREACHABLE)
    )
