"""Connections between the legs of one day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MINUTES = 1500  # clock times run from 0000 to 2459
CLOCK = pa.array([f"{m // 60:02}{m % 60:02}" for m in range(MINUTES)])
AT_ONCE = 2_000_000  # pairs of legs looked at together
CONNECTIONS = ("flight_date date, origin string, dest string, via string, first_flight string, second_flight string, "
               "dep_time string, arr_time string")


def _ranked(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each text's rank among the distinct ones in binary order, and these."""
    coded = pa.concat_arrays(values.chunks).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))


def _first_of(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The first row of each key, in the given order."""
    return order[np.sort(np.unique(key[order], return_index=True)[1])]


def earliest_connections(day: pa.Table, shortest: int, longest: int) -> pa.Table:
    """For each pair of airports, the one-stop connection of the day that arrives earliest.

    ``day`` holds ``flight_date, origin, dest, flight`` and, in minutes,
    ``leaves`` and ``arrives``.  Ties go to the latest departure, then the
    smallest stop, first and second flight.  Pairs of legs are looked at for a
    few origins at a time, and each is one number that sorts like these rules.
    """
    ports, names = _ranked(pa.chunked_array(day["origin"].chunks + day["dest"].chunks))
    origin, dest = ports[:day.num_rows], ports[day.num_rows:]
    flight, flights = _ranked(day["flight"])
    leaves, arrives = (day[c].to_numpy().astype(np.int64) for c in ("leaves", "arrives"))
    size = len(names)

    # Of equal arrivals at the stop the latest departure is best, of equal departures from it the earliest arrival.
    one = _first_of((origin * size + dest) * MINUTES + arrives, np.lexsort((flight, dest, -leaves)))
    two = _first_of((origin * size + dest) * MINUTES + leaves, np.lexsort((flight, arrives)))
    looks = np.stack([leaves[one], dest[one], flight[one]])
    place = np.concatenate([[0], np.cumsum((looks[:, 1:] != looks[:, :-1]).any(axis=0))])  # alike: one place
    shown = one[np.unique(place, return_index=True)[1]]
    by_origin = np.argsort(origin[one], kind="stable")
    one, place = one[by_origin], place[by_origin]
    two = two[np.argsort(origin[two] * MINUTES + leaves[two], kind="stable")]

    clock = origin[two] * MINUTES + leaves[two]
    start = np.searchsorted(clock, dest[one] * MINUTES + arrives[one] + shortest)
    end = np.searchsorted(clock, dest[one] * MINUTES + np.minimum(arrives[one] + longest, MINUTES - 1), "right")
    met = np.maximum(end - start, 0)
    part = np.cumsum(np.bincount(origin[one], met, size) + size) // AT_ONCE  # of each origin
    found = []
    for p in np.unique(part):
        some = slice(*np.searchsorted(part[origin[one]], [p, p + 1]))
        low, high = np.searchsorted(part, [p, p + 1])
        n = met[some]
        first = np.repeat(np.arange(some.start, some.stop), n)
        second = two[np.arange(len(first)) + np.repeat(start[some] - np.cumsum(n) + n, n)]
        value = (arrives[second] * len(shown) + place[first]) * len(flights) + flight[second]
        onward = dest[second] != origin[one[first]]
        best = np.full((high - low) * size, np.iinfo(np.int64).max)
        np.minimum.at(best, ((origin[one[first]] - low) * size + dest[second])[onward], value[onward])
        pair = np.flatnonzero(best < np.iinfo(np.int64).max)
        found.append(np.stack([pair + low * size, best[pair]]))
    pair, value = np.concatenate(found, axis=1)
    rest, second_flight = np.divmod(value, len(flights))
    arrival, place = np.divmod(rest, len(shown))
    first = shown[place]
    columns = [pa.repeat(day["flight_date"][0], len(pair)), names.take(pa.array(pair // size)), names.take(pa.array(pair % size)),
               names.take(pa.array(dest[first])), flights.take(pa.array(flight[first])), flights.take(pa.array(second_flight)),
               CLOCK.take(pa.array(leaves[first])), CLOCK.take(pa.array(arrival))]
    return pa.Table.from_arrays(columns, [c.split()[0] for c in CONNECTIONS.split(", ")])
