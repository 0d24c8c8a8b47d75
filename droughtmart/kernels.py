"""Python kernels that run inside Spark tasks, each on a bounded amount of data."""

import json
import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_PUNCTUATION = re.compile(r"[ \t\r\n]*([\[,\]]?)[ \t\r\n]*")
_JSON_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]')
_ELEMENTS_PER_BATCH = 10_000
_JSON_CHUNK_BYTES = 2**18


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``size - 1`` to the smallest node id in its connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        edge_roots = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def label_block(links: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the smallest node id in its connected component, using only one block's edges."""
    nodes, node_idx = np.unique(
        np.concatenate([links["left"], links["right"]]), return_inverse=True
    )
    roots = find_component_roots(len(nodes), *np.split(node_idx, 2))
    return pd.DataFrame(
        {"block": links["block"].iloc[0], "node": nodes, "root": nodes[roots]}
    )


def _flatten_date_lists(
    batch: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-station ``dates`` lists, returning the list lengths and each entry's station and date indices."""
    lengths = batch["dates"].map(len).to_numpy()
    return (
        lengths,
        np.repeat(np.arange(len(batch)), lengths),
        np.concatenate(batch["dates"].tolist()),
    )


def station_departures(
    batches: Iterator[pd.DataFrame], effects: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Demean the date effects within each station, then sum them by date across the partition."""
    totals = np.zeros(len(effects))
    for batch in batches:
        lengths, station_idx, date_idx = _flatten_date_lists(batch)
        station_means = np.bincount(station_idx, effects[date_idx]) / lengths
        totals += np.bincount(
            date_idx, effects[date_idx] - station_means[station_idx], len(effects)
        )
    yield pd.DataFrame({"date": np.flatnonzero(totals), "total": totals[totals != 0]})


def linked_dates(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Map each date to the smallest date connected to it through the partition's stations, omitting self-mappings."""
    dates = roots = np.arange(size)
    for batch in batches:
        lengths, station_idx, date_idx = _flatten_date_lists(batch)
        first_date_idx = date_idx[np.cumsum(lengths) - lengths][station_idx]
        roots = find_component_roots(
            size,
            np.concatenate([dates, date_idx]),
            np.concatenate([roots, first_date_idx]),
        )
    yield pd.DataFrame({"date": dates[dates != roots], "root": roots[dates != roots]})


def make_mean_effect_fn(effects: np.ndarray) -> Callable[[pd.Series], pd.Series]:
    """Build a function that computes the mean effect for each list of dates."""

    def compute_mean_effects(dates: pd.Series) -> pd.Series:
        lengths, station_idx, date_idx = _flatten_date_lists(dates.to_frame("dates"))
        return pd.Series(np.bincount(station_idx, effects[date_idx]) / lengths)

    return compute_mean_effects


def maximum_spanning_forest(links: pd.DataFrame) -> pd.DataFrame:
    """Return the ``left``-``right`` edges of a maximum spanning forest by ``weight``, using Kruskal's algorithm."""
    links = links.sort_values(["weight", "left", "right"], ascending=False)
    parents = {}
    in_forest = []

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for left, right in zip(
        links["left"].tolist(), links["right"].tolist(), strict=True
    ):
        in_forest.append(find_root(left) != find_root(right))
        parents[find_root(left)] = find_root(right)
    return links[np.array(in_forest, bool)]


def task_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Incrementally compute a partition's ``maximum_spanning_forest``, which never has more edges than nodes."""
    forest = []
    for links in batches:
        forest = [maximum_spanning_forest(pd.concat([*forest, links]))]
    yield from forest


def _find_nesting_end(text: str, start: int) -> int:
    """Return the offset just past the bracket that closes the one at ``start``, ignoring brackets inside strings."""
    depth = 0
    for token in _JSON_STRING_OR_BRACKET.finditer(text, start):
        depth += (token[0] in "[{") - (token[0] in "]}")
        if not depth:
            return token.end()
    raise ValueError("A bracket is never closed.")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"JSON has no {constant}.")


def scan_json_array(content: bytes, field: str) -> list[tuple[int, int, bytes | None]]:
    """Return the byte range of each element in a JSON array, along with the raw numeric literal of its ``field``.

    The literal is None if the field is missing or null, and empty if it is not numeric. Raises ``ValueError``
    unless the input is a single well-formed array.
    """
    # Latin-1 makes string indices equal to byte offsets. Numbers are kept as text to avoid rounding.
    text, elements = content.decode("latin-1"), []
    decode = json.JSONDecoder(
        parse_float=str.encode,
        parse_int=str.encode,
        parse_constant=_reject_json_constant,
    ).raw_decode
    delimiter = _JSON_PUNCTUATION.match(text)
    if delimiter[1] != "[":
        raise ValueError("The text is not an array.")
    if text.startswith("]", delimiter.end()):
        delimiter = _JSON_PUNCTUATION.match(text, delimiter.end())
    while delimiter[1] == ("," if elements else "["):
        try:
            value, end = decode(text, delimiter.end())
        except RecursionError:
            value, end = None, _find_nesting_end(text, delimiter.end())
        digits = value.get(field) if isinstance(value, dict) else None
        elements.append(
            (delimiter.end(), end, digits if isinstance(digits, bytes | None) else b"")
        )
        delimiter = _JSON_PUNCTUATION.match(text, end)
    if delimiter[1] != "]" or delimiter.end() < len(text):
        raise ValueError("The array does not end with the text.")
    return elements


def split_arrays(
    batches: Iterator[pa.RecordBatch], field: str
) -> Iterator[pa.RecordBatch]:
    """Explode each file's ``contenu`` into ``numero`` (1-based), ``texte`` and ``digits`` using ``scan_json_array``.

    A file that is not a valid JSON array yields one row with its full text and a null ``numero``.
    """
    types = {"numero": pa.int64(), "texte": pa.string(), "digits": pa.string()}

    def build_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        file_indices, *values = zip(*rows, strict=True)
        meta = files.drop_columns("contenu").take(list(file_indices))
        return pa.record_batch(
            [*meta.columns, *map(pa.array, values, types.values())],
            [*meta.column_names, *types],
        )

    for files in batches:
        rows = []
        for file_idx, content in enumerate(files["contenu"].cast(pa.large_binary())):
            if (content := content.as_py()) is None:
                continue
            try:
                elements = scan_json_array(content, field)
            except ValueError:
                elements = []
                rows.append((file_idx, None, content, None))
            for position, (start, end, digits) in enumerate(elements, start=1):
                rows.append((file_idx, position, content[start:end], digits))
                if len(rows) >= _ELEMENTS_PER_BATCH:
                    yield build_batch(files, rows)
                    rows = []
        if rows:
            yield build_batch(files, rows)


def summarize_json_chunk(text: bytes) -> dict:
    """Summarize the quotes and bracket nesting of a JSON chunk that starts at a comma, independently of prior chunks.

    Returns the ``quotes`` count and two ``nestings``: one assuming the chunk starts outside a string, one inside.
    Each holds the net depth ``change``, the ``lowest`` depth of any unquoted comma, and the ``offset`` of the first
    such comma at that depth.
    """
    data = np.frombuffer(text.replace(rb"\\", b"__").replace(rb"\"", b"__"), "S1")
    offsets = np.flatnonzero(np.isin(data.view(np.uint8), list(b'",[]{}')))
    tokens, nestings = data[offsets], []
    is_quote = tokens == b'"'
    depth_deltas = np.isin(tokens, [b"[", b"{"]).astype(int) - np.isin(
        tokens, [b"]", b"}"]
    )
    after_odd_quotes = np.logical_xor.accumulate(is_quote)
    for is_unquoted in (~after_odd_quotes, after_odd_quotes):
        depth = np.cumsum(depth_deltas * is_unquoted)
        commas = np.flatnonzero(is_unquoted & (tokens == b","))
        nestings.append({"change": int(depth[-1]), "lowest": None, "offset": None})
        if len(commas):
            min_depth_comma = commas[depth[commas].argmin()]
            nestings[-1] |= {
                "lowest": int(depth[min_depth_comma]),
                "offset": int(offsets[min_depth_comma]),
            }
    return {"quotes": int(is_quote.sum()), "nestings": nestings}


def json_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate each block's ``text`` fragments into chunks and add the ``summarize_json_chunk`` fields.

    Every fragment is prefixed with a comma.
    """
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["bytes"].to_numpy(), dtype=np.int64) // _JSON_CHUNK_BYTES
        )
        keys = np.stack(
            [
                pc.dictionary_encode(batch["uri"]).indices.to_numpy(),
                batch["block"].to_numpy(),
                chunk_ids,
            ]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist(), len(batch)]
        ):
            text = b",".join(
                [b"", *batch["text"][start:end].cast(pa.large_binary()).to_pylist()]
            )
            chunk = {
                name: batch[name][start].as_py() for name in ("uri", "block", "place")
            }
            yield pa.RecordBatch.from_pylist(
                [
                    chunk
                    | {"bytes": len(text), "text": text}
                    | summarize_json_chunk(text)
                ],
                schema,
            )


def since_last_zero(days: np.ndarray, values: np.ndarray) -> int:
    """Return the index of the last day whose value is zero, or 0 if there is none."""
    return int(np.flatnonzero(values == 0).max(initial=0))


def within_last(days: np.ndarray, values: np.ndarray, length: int) -> int:
    """Return the start index of the trailing window of ``length`` calendar days that ends on the latest day."""
    return int(np.searchsorted(days, days[-1] - length + 1))


def update_daily_state(
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    find_cutoff: Callable[[np.ndarray, np.ndarray], int],
) -> Iterator[pd.DataFrame]:
    """Merge new rows into a station's state, keeping the minimum ``value`` per ``day``, and summarize retained days.

    Days before the index returned by ``find_cutoff`` are evicted, so the cutoff must never move backwards as more
    days arrive.
    """
    previous = [np.array(state.get, np.int64)] if state.exists else []
    merged = np.hstack(
        [
            *previous,
            *(np.array([batch["day"], batch["value"]], np.int64) for batch in batches),
        ]
    )
    merged = merged[:, np.lexsort(merged[::-1])]
    merged = merged[:, np.unique(merged[0], return_index=True)[1]]
    days, values = merged[:, find_cutoff(*merged) :]
    state.update((days.tolist(), values.tolist()))
    summary = [*key, days[0], days[-1], len(days), values.sum()]
    yield pd.DataFrame(
        [summary], columns=["station_code", "first_day", "last_day", "count", "total"]
    )
