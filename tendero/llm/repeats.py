"""Find every stretch of documents that stands elsewhere earlier, exactly and without pairing.

Texts are sequences of units (bytes or words), and a *window* is a fixed number
of consecutive units. Asking for each window whether an equal one starts earlier
would move every window of the corpus. Instead, each window is represented by one
*anchor* inside it, picked by content alone, so that equal windows pick equal
anchors. Neighbouring windows mostly share theirs. An anchor travels with two
hashes: one of the units around it, which all of its windows contain, and one of
everything its windows cover.

1. Anchors go to the task that owns their key. Where the whole cover is the same as
   an earlier one's, all windows of the anchor are repeats.
2. Where a key has different covers, only some windows may agree. Those few anchors
   fetch their units from the documents.
3. Their windows are sorted as strings, one key range at a time, and equal ones are
   told apart by order. A line that stands in very many surroundings has more windows
   than one task should sort: those are dealt by a hash of their own content instead.
4. The documents drop the units that repeated windows cover.

Each batch settles its own copies before anything is sent, so however often a
passage occurs, a task sends one row for it. Rows travel packed by destination.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.texts import SpanHashes, byte_view, runs
from tendero.session import checkpoint_dir

NO_ID = np.iinfo(np.int64).max
SORTED_AT_ONCE = 1 << 19
TASK_BYTES = 1 << 26  # text that one group of documents, and the anchors of one task, come from at most
LONGEST_WINDOW = (1 << 16) - 1  # as an anchor's windows are counted in two bytes

#: A stretch of ``count`` windows of one document. ``tag`` tells rows with the same id apart.
PLACE = [("doc", "<i8"), ("tag", "<u4"), ("start", "<u4"), ("count", "<u2")]
ANCHOR = np.dtype([("key", "<u8"), ("cover", "<u8"), *PLACE])
SENT_ANCHOR = np.dtype([("key", "<u4"), ("cover", "<u8"), *PLACE])  # the task stands for the other half
PLACE = np.dtype(PLACE)
SORTED = ("doc", "start")


class Layout(Protocol):
    """How texts become units, and which windows count as earlier."""

    window: int
    same_document: bool

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts and the number of units before each text."""

    def values(self, units: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each unit."""

    def anchors(self, units: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last window start of every anchor, and the anchors' keys."""

    def kept(self, text: bytes, removed: np.ndarray | None) -> bytes:
        """The text without the removed units; None: nothing is removed."""


def window_owners(ranks: np.ndarray, span: int, firsts: np.ndarray, window: int,
                  lead: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start that share an anchor, and the anchor's place.

    The anchor of the window at ``s`` is the leftmost least of the ``span`` ranks from
    ``s + lead``. Windows never cross the ``firsts`` between texts.
    """
    size = len(ranks) - span + 1 - lead
    total = int(firsts[-1])
    if size <= 0:
        return (np.zeros(0, np.int64),) * 3
    places = np.uint64((1 << max(1, len(ranks).bit_length())) - 1)
    least = (ranks & ~places) | np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - span + width], least[span - width:])
    chosen = (least[lead:lead + size] & places).astype(np.int64)
    edge = np.zeros(total + 1, np.int32)
    np.add.at(edge, np.maximum(firsts[1:] - window + 1, firsts[:-1]), 1)
    np.add.at(edge, firsts[1:], -1)
    fits = np.zeros(size + 2, bool)
    reach = min(size, total)
    fits[1:reach + 1] = np.cumsum(edge)[:reach] == 0
    moved = np.ones(size + 1, bool)
    moved[1:-1] = chosen[1:] != chosen[:-1]
    low = np.flatnonzero(fits[1:-1] & (moved[:-1] | ~fits[:-2]))
    high = np.flatnonzero(fits[1:-1] & (moved[1:] | ~fits[2:]))
    return low, high, chosen[low]


def squeeze(*parts: np.ndarray) -> bytes:
    """The arrays' bytes, compressed, behind their length."""
    raw = b"".join(part.tobytes() for part in parts)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def expand(page: bytes) -> bytes:
    return pa.decompress(page[8:], int.from_bytes(page[:8], "little"), "zstd", asbytes=True)


def pack(rows: np.ndarray, *more: np.ndarray) -> bytes:
    """A structured array column by column, sorted columns as steps, and further arrays after it."""
    return squeeze(*(np.diff(rows[name], prepend=rows.dtype[name].type(0)) if name in SORTED else rows[name]
                     for name in rows.dtype.names), *more)


def unpack(page: bytes, kind: np.dtype, count: int | None = None) -> tuple[np.ndarray, bytes]:
    """The ``count`` rows of a packed page (all of it by default), and what follows them."""
    raw = expand(page)
    rows, at = np.empty(len(raw) // kind.itemsize if count is None else count, kind), 0
    for name in kind.names:
        column = np.frombuffer(raw, kind[name], len(rows), at)
        rows[name] = np.cumsum(column, dtype=column.dtype) if name in SORTED else column
        at += column.nbytes
    return rows, raw[at:]


def _pages(rows: np.ndarray, targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each target, by document and start."""
    order = np.lexsort((rows["start"], rows["doc"], targets))
    rows, targets = rows[order], targets[order]
    cuts = np.flatnonzero(np.diff(targets, prepend=-1, append=-1)) if len(rows) else []
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield int(targets[first]), rows[first:last]


def _home(ids: np.ndarray, homes: int) -> np.ndarray:
    """The group of documents that each id belongs to."""
    return np.mod(ids, homes)


def _later(rows: np.ndarray, group: np.ndarray, same_document: bool) -> np.ndarray:
    """Which rows come after the first of their group; rows are sorted by group and order."""
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(rows)), 0))
    later = rows["doc"] > rows["doc"][first]
    return later | (rows["start"] > rows["start"][first]) if same_document else later


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """All parts as one array; the list is emptied, so that they are not held twice while that is sorted."""
    rows = np.concatenate(parts)
    parts.clear()
    return rows


def _sort_anchors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by key, cover and order, and the number of each one's (key, cover) group."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["cover"], rows["key"]))]
    new = (rows["key"][1:] != rows["key"][:-1]) | (rows["cover"][1:] != rows["cover"][:-1])
    return rows, np.append(0, np.cumsum(new)) if len(rows) else np.zeros(0, np.int64)


def _identities(table: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids (NULL counts as the largest) and text tags of the documents."""
    ids = table.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False) \
        if isinstance(table, pa.RecordBatch) else table.column("doc_id").fill_null(NO_ID).to_numpy()
    data, offsets = byte_view(_one_array(table.column("text")))
    view = memoryview(data)
    tags = np.fromiter((zlib.crc32(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:])), np.uint32, len(ids))
    return ids.astype(np.int64), tags


def _one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks]) if column.num_chunks \
            else pa.array([], pa.large_string())
    return column


def _batch(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[n], kind) for n, kind in kinds.items()], names=list(kinds))


SENT = {"target": pa.int32(), "home": pa.int32(), "page": pa.binary()}
SENT_DDL = "target INT, home INT, page BINARY"
FOUND = {"home": pa.int32(), "settled": pa.bool_(), "crowded": pa.bool_(), "page": pa.binary()}
FOUND_DDL = "home INT, settled BOOLEAN, crowded BOOLEAN, page BINARY"
#: Pages of settled places have a home, those of anchors with their units a count, those of windows neither.
OPENED = {"target": pa.int32(), "home": pa.int32(), "count": pa.int32(), "page": pa.binary()}
OPENED_DDL = "target INT, home INT, count INT, page BINARY"


def _as_places(rows: np.ndarray) -> np.ndarray:
    return rows[list(PLACE.names)].astype(PLACE)


def _found(rows: np.ndarray, homes: int, settled: bool = True, crowded: bool = False) -> pa.RecordBatch:
    """The rows packed by the group of documents they belong to."""
    columns = {name: [] for name in FOUND}
    for home, page in _pages(rows, _home(rows["doc"], homes)):
        for name, value in zip(FOUND, (home, settled, crowded, pack(page))):
            columns[name].append(value)
    return _batch(columns, FOUND)


def _passed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pages that were settled before they were sent."""
    passed = batch.filter(batch.column("home").is_valid())
    return pa.record_batch([passed.column("home"), pa.array([True] * len(passed), pa.bool_()),
                            pa.array([False] * len(passed), pa.bool_()), passed.column("page")], names=list(FOUND))


def _send_anchors(layout: Layout, tasks: int, homes: int) -> Callable:
    """Anchors of each batch, packed by owner; those settled within the batch, by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = _identities(batch)
            texts, parts = batch.column("text"), [np.zeros(0, ANCHOR)]
            for first, last in runs(byte_view(texts)[1]):
                units, firsts = layout.units(texts.slice(first, last - first))
                low, high, keys = layout.anchors(units, firsts)
                owner = np.searchsorted(firsts, low, "right") - 1
                rows = np.empty(len(low), ANCHOR)
                rows["key"], rows["doc"], rows["tag"] = keys, ids[first + owner], tags[first + owner]
                rows["cover"] = SpanHashes(layout.values(units)).of(low, high + layout.window)
                rows["start"], rows["count"] = low - firsts[owner], high - low + 1
                parts.append(rows)
            rows, group = _sort_anchors(_joined(parts))
            later = _later(rows, group, layout.same_document) if len(rows) else np.zeros(0, bool)
            done, sent = _as_places(rows[later]), rows[~later]
            del rows, group, later
            columns = {"target": [], "home": [], "page": []}
            for home, page in _pages(done, _home(done["doc"], homes)):
                columns["target"].append(home % tasks)
                columns["home"].append(home)
                columns["page"].append(pack(page))
            targets = ((sent["key"] & np.uint64(0xFFFFFFFF)) % np.uint64(tasks)).astype(np.int64)
            sent["key"] >>= np.uint64(32)
            for target, page in _pages(sent.astype(SENT_ANCHOR), targets):
                columns["target"].append(target)
                columns["home"].append(None)
                columns["page"].append(pack(page))
            yield _batch(columns, SENT)
    return run


def _compare_covers(layout: Layout, homes: int) -> Callable:
    """Settles anchors whose whole cover occurs earlier; leaves open those whose key has others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros(0, SENT_ANCHOR)]
        for batch in batches:
            yield _passed(batch)
            sent = batch.filter(batch.column("home").is_null())
            parts += [unpack(page, SENT_ANCHOR)[0] for page in sent.column("page").to_pylist()]
        rows, group = _sort_anchors(_joined(parts))
        if not len(rows):
            return
        later = _later(rows, group, layout.same_document)
        cuts = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1]))
        differs = group[np.append(cuts[1:], len(rows)) - 1] > group[cuts]
        sizes = np.diff(np.append(cuts, len(rows)))
        contested = np.repeat(differs, sizes) & ~later
        windows = np.add.reduceat(np.where(contested, rows["count"], 0), cuts, dtype=np.int64)
        crowded = np.repeat(windows > SORTED_AT_ONCE, sizes)
        yield _found(_as_places(rows[later]), homes)
        yield _found(rows[contested & ~crowded], homes, settled=False)
        yield _found(rows[contested & crowded], homes, settled=False, crowded=True)
    return run


def _row_finder(ids: np.ndarray, tags: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the row of each place's document; of equal rows always the same one."""
    order = np.lexsort((tags, ids))
    ids, tags = ids[order], tags[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]))
    order, known = order[new], ids[new].astype("<i8")
    wide = np.stack([known.view(np.uint64) ^ np.uint64(1 << 63), tags[new]], axis=1).astype(">u8")
    keys = np.ascontiguousarray(wide).view("V16").ravel()

    def find(places: np.ndarray) -> np.ndarray:
        wanted = np.stack([places["doc"].astype("<i8").view(np.uint64) ^ np.uint64(1 << 63), places["tag"]],
                          axis=1).astype(">u8")
        return order[np.searchsorted(keys, np.ascontiguousarray(wanted).view("V16").ravel())]
    return find


def _windows(layout: Layout, rows: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Each window of the anchors as a row of its own, its content's hash as cover."""
    sizes, counts = _covered(rows, layout.window), rows["count"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    at = _ranges(starts, counts)
    windows = np.repeat(rows, counts)
    windows["cover"] = SpanHashes(layout.values(covered)).of(at, at + layout.window)
    windows["start"] += (at - np.repeat(starts, counts)).astype(np.uint32)
    windows["count"] = 1
    return windows


def _fetch_units(layout: Layout, tasks: int) -> Callable:
    """The units that open anchors cover, packed by the anchors' owner.

    Of crowded keys, the windows go to the owners of their content, but for those that stand
    earlier in the same group of documents: they are settled here.
    """
    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        columns = {name: [] for name in OPENED}

        def send(*values: object) -> None:
            for name, value in zip(OPENED, values):
                columns[name].append(value)

        if found.num_rows:
            parts = [unpack(page, SENT_ANCHOR)[0] for page in found.column("page").to_pylist()]
            rows = np.concatenate(parts)
            crowded = np.repeat(found.column("crowded").to_numpy(), [len(part) for part in parts])
            texts = _one_array(documents.column("text"))
            find = _row_finder(*_identities(documents))
            taken = np.unique(find(rows))
            units, firsts = layout.units(texts.take(pa.array(taken)))

            def covered(chosen: np.ndarray) -> np.ndarray:
                starts = firsts[np.searchsorted(taken, find(chosen))] + chosen["start"]
                return units[_ranges(starts, _covered(chosen, layout.window))]

            few, many = rows[~crowded], rows[crowded]
            for target, chosen in _pages(few, few["key"].astype(np.int64) % tasks):
                send(target, None, len(chosen), pack(chosen, covered(chosen)))
            home = found.column("home")[0].as_py()
            shares = np.cumsum(many["count"], dtype=np.int64) // SORTED_AT_ONCE
            for chosen in np.split(many, np.flatnonzero(np.diff(shares)) + 1) if len(many) else []:
                windows, group = _sort_anchors(_windows(layout, chosen, covered(chosen)))
                later = _later(windows, group, layout.same_document)
                for _, page in _pages(_as_places(windows[later]), np.zeros(later.sum(), np.int64)):
                    send(home % tasks, home, None, pack(page))
                sent = windows[~later]
                for target, page in _pages(sent, (sent["cover"] % np.uint64(tasks)).astype(np.int64)):
                    send(target, None, None, pack(page))
        return pa.Table.from_batches([_batch(columns, OPENED)])
    return run


def _covered(rows: np.ndarray, window: int) -> np.ndarray:
    return rows["count"].astype(np.int64) + window - 1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of each range from its start, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _compare_windows(layout: Layout, homes: int, kind: np.dtype) -> Callable:
    """Sorts the windows of open anchors, a range of keys at a time, and settles repeated ones.

    Windows that come by themselves are compared by key and content hash.
    """
    def settle(rows: np.ndarray, units: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = rows["count"].astype(np.int64)
        at = _ranges(starts, counts)
        strings = np.lib.stride_tricks.sliding_window_view(units, layout.window)[at]
        strings = np.ascontiguousarray(strings).view(f"S{strings.shape[1] * units.itemsize}").ravel()
        places = np.repeat(_as_places(rows), counts)
        places["start"] += (at - np.repeat(starts, counts)).astype(np.uint32)
        places["count"] = 1
        _, text = np.unique(strings, return_inverse=True)
        order = np.lexsort((places["start"], places["doc"], text))
        places = places[order]
        return places[_later(places, text[order], layout.same_document)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, units, alone = [np.zeros(0, SENT_ANCHOR)], [np.zeros(0, kind)], []
        for batch in batches:
            yield _passed(batch)
            sent = batch.filter(batch.column("home").is_null())
            for count, page in zip(sent.column("count").to_pylist(), sent.column("page").to_pylist()):
                anchors, covered = unpack(page, SENT_ANCHOR, count)
                if count is None:
                    alone.append(anchors)
                else:
                    rows.append(anchors)
                    units.append(np.frombuffer(covered, kind))
        if alone:
            windows, group = _sort_anchors(_joined(alone))
            yield _found(_as_places(windows[_later(windows, group, layout.same_document)]), homes)
            del windows, group
        rows, units = _joined(rows), _joined(units)
        sizes = _covered(rows, layout.window)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(rows["key"], kind="stable")
        rows, starts = rows[order], starts[order]
        ends = np.flatnonzero(np.append(rows["key"][1:] != rows["key"][:-1], True)) + 1 if len(rows) else []
        windows = np.cumsum(rows["count"], dtype=np.int64)
        first = 0
        while first < len(rows):
            before = windows[first - 1] if first else 0
            fits = ends[(ends > first) & (windows[ends - 1] <= before + SORTED_AT_ONCE)]
            last = fits[-1] if len(fits) else ends[ends > first][0]
            yield _found(settle(rows[first:last], units, starts[first:last]), homes)
            first = last
    return run


KEPT = {"doc_id": pa.int64(), "n_units": pa.int64(), "removed": pa.list_(pa.struct(
    [("start", pa.int64()), ("stop", pa.int64())])), "kept": pa.binary()}
KEPT_DDL = "doc_id BIGINT, n_units BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"


def _remove(layout: Layout) -> Callable:
    """Each document without the units that settled windows cover."""
    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        ids, tags = _identities(documents)
        texts = _one_array(documents.column("text"))
        places = np.concatenate([np.zeros(0, PLACE), *(
            unpack(page, PLACE)[0] for page in found.column("page").to_pylist())])
        places = places[np.lexsort((places["start"], places["tag"], places["doc"]))]
        sides = [np.searchsorted(places["doc"], ids, side) for side in ("left", "right")]
        columns = {name: [] for name in KEPT}
        for first, last in runs(byte_view(texts)[1]):
            part = texts.slice(first, last - first)
            counts = np.diff(layout.units(part)[1])
            for row, count, text in zip(range(first, last), counts.tolist(), part):
                own = places[sides[0][row]:sides[1][row]]
                own = own[own["tag"] == tags[row]]
                removed, spans = None, []
                if len(own):
                    edge = np.zeros(count + 1, np.int32)
                    np.add.at(edge, own["start"], 1)
                    np.add.at(edge, own["start"] + _covered(own, layout.window), -1)
                    removed = np.cumsum(edge[:-1]) > 0
                    cuts = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
                    spans = [{"start": a, "stop": b} for a, b in zip(cuts[::2], cuts[1::2])]
                columns["doc_id"].append(None if ids[row] == NO_ID else int(ids[row]))
                columns["n_units"].append(count)
                columns["removed"].append(spans)
                columns["kept"].append(layout.kept((text.as_py() or "").encode(), removed))
        return pa.Table.from_batches([_batch(columns, KEPT)])
    return run


def without_repeats(documents: DataFrame, layout: Layout, kind: np.dtype) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: its number of units, the removed ranges and what is kept.

    NULL texts are empty; a NULL id counts as the largest. Rows that share an id and text are
    judged alike. ``kind`` is the units' numpy type.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    if layout.window > LONGEST_WINDOW:
        raise ValueError(f"windows may have {LONGEST_WINDOW} units at most")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    homes = 2 * tasks + 1
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    sent = documents.mapInArrow(_send_anchors(layout, tasks, homes), SENT_DDL)
    found = sent.repartitionById(tasks, "target").mapInArrow(_compare_covers(layout, homes), FOUND_DDL).checkpoint()

    at_home = documents.withColumn(
        "home", F.pmod(F.coalesce("doc_id", F.lit(int(NO_ID))), F.lit(homes)).cast("int")).groupBy("home")
    opened = at_home.cogroup(found.where("NOT settled").groupBy("home")).applyInArrow(
        _fetch_units(layout, tasks), OPENED_DDL)
    settled = opened.repartitionById(tasks, "target").mapInArrow(_compare_windows(layout, homes, kind), FOUND_DDL)
    return at_home.cogroup(found.where("settled").union(settled).groupBy("home")).applyInArrow(
        _remove(layout), KEPT_DDL)
