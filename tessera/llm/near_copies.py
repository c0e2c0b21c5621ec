"""Groups of near copies: an exact join on the Jaccard similarity of word shingles.

Two sets that are 80 % alike or more differ in few shingles. Their hash space is cut
into more segments than that, so at least one segment holds the same shingles
in both: sets meet on the hash of each segment's content. How many segments
there are depends on the size band of the larger set. Where it costs less,
half as many segments are used, and each is also entered without any one of
its shingles. Sets that meet are compared exactly, in rounds that leave out
pairs already known to be connected, so a large group of copies doesn't give
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shared import attach, may_hold, presence, written
from tessera.llm.words import BASE, hashed_words, mixed, shingles, word_bytes
from tessera.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORDS = 4  # in a shingle, unless the caller says otherwise
ALIKE = 85  # per cent, likewise
BAND = 1.5  # ratio of a size band's ends
SKETCH = (512, 8192)  # bits, least and most
CELL = 4096  # rows of a bucket that are compared at once
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, label: str) -> DataFrame:
    """The rows as written(), without the files of their shuffles, which together are several times the input."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return written(df, label)
    finally:
        conf.set(FREE_SHUFFLES, before)


def most_apart(sizes: int | np.ndarray, percent: int = ALIKE) -> int | np.ndarray:
    """How many shingles may lie in one set only, for sets with so many in sum."""
    return (100 - percent) * sizes // (100 + percent)


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    return 2 if band == 0 else ceil(band_start(band - 1) * BAND)


def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def allocation(band: int, percent: int = ALIKE, crowded: float = 1.0) -> tuple[int, int, bool]:
    """Segments of a band, how many may be empty in a set, and whether one shingle is also left out.

    The cost counts index rows, and for the `crowded` share of sets, which
    resemble another by half, the chance to meet in vain, worth ten rows.
    """
    low, high = band_start(band), band_start(band + 1) - 1
    apart = most_apart(2 * high, percent)
    empty = (apart + 1) * exp(-low * percent / 100 / (apart + 1))
    spare = ceil(empty + 3 * sqrt(empty))
    whole, halves = apart + 1 + spare, apart // 2 + 1
    cost_whole = whole + 10 * crowded * whole * 0.5 ** (low / whole)
    cost_left_out = low + halves + 10 * crowded * halves * (low / halves + 1) * 0.5 ** (low / halves)
    return (whole, spare, False) if cost_whole <= cost_left_out else (halves, 0, True)


def signatures(members: np.ndarray, percent: int = ALIKE, crowded: float = 1.0) -> np.ndarray:
    """Hashes on which a set meets every set that is alike enough."""
    size = len(members)
    out = []
    values, place = mixed(members), members ^ (members >> np.uint64(32))
    for band in range(band_of(size), band_of(size * 100 // percent) + 1) if size > 1 else ():
        segments, spare, left_out = allocation(band, percent, crowded)
        at = (mixed(place + np.uint64(band)) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        counts = np.bincount(at, minlength=segments)
        sums = np.zeros(segments, dtype=np.uint64)
        used = np.flatnonzero(counts)
        sums[used] = np.add.reduceat(values[order], (np.cumsum(counts) - counts)[used])
        key = np.arange(segments, dtype=np.uint64) * np.uint64(BASE) + np.uint64(band)
        if left_out:
            out += [mixed(mixed(sums) + key), mixed(mixed(sums[at] - values) + key[at])]
        else:
            kept = used if segments - len(used) <= spare else slice(None)
            out.append(mixed(mixed(sums[kept]) + key[kept]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def name_of(members: np.ndarray) -> int:
    """A set's own hash."""
    total = np.add.reduce(mixed(members ^ np.uint64(BASE)), dtype=np.uint64) if len(members) else np.uint64(0)
    return int(mixed(np.array([total + np.uint64(len(members))]))[0].view(np.int64))


def sketch(members: np.ndarray) -> bytes:
    """Bits that say whether an odd number of shingles falls on them: sets differ in at least as many shingles as bits.

    They are twice as many as shingles or more, within SKETCH, so that they also tell long texts apart.
    """
    size = min(max(SKETCH[0], 1 << (2 * len(members) - 1).bit_length()), SKETCH[1])
    odd = np.bincount((members % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def same_width(bits: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sketches that end at `ends` as rows of one width, the longer ones folded to that of the shortest."""
    widths = np.diff(ends)
    least = widths.min()
    if (widths == least).all():
        return bits[ends[0] : ends[-1]].reshape(-1, least)
    out = np.empty((len(widths), least), dtype=np.uint64)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        own = bits[ends[rows, None] + np.arange(width)]
        out[rows] = np.bitwise_xor.reduce(own.reshape(len(rows), -1, least), axis=1)
    return out


def packed(members: np.ndarray) -> bytes:
    """The upper six bytes of each shingle: as good as all eight for comparing two sets, and a quarter less to move."""
    return members.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(members: bytes) -> np.ndarray:
    out = np.zeros((len(members) // 6, 8), dtype=np.uint8)
    out[:, 2:] = np.frombuffer(members, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def sets_of(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; the whole sequence as one for fewer words."""
    for _, ends, hashes in hashed_words(texts, word_bytes(WHITE_SPACE)):
        full = shingles(hashes, words) + np.uint64(words)
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            n = end - start
            if n < words:
                yield shingles(hashes[start:end], n) + np.uint64(n) if n else hashes[:0]
                continue
            own = np.sort(full[start : end - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]


def set_names(documents: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, node (the name of the document's set) and its least shingle; documents without words have no node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), name_of(s), s[0].view(np.int64)) if len(s) else (0, None, None) for s in sets_of(batch.column("text"), words)]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_shingles", "node", "least"])

    kind = documents.schema["id"].dataType.simpleString()
    return settled(documents.select("id", "text").mapInArrow(run, f"id {kind}, n_shingles long, node long, least long"), "names")


def crowded_share(names: DataFrame) -> float:
    """The share of different sets whose least shingle another one has too, as half-alike sets do half of the time."""
    groups = names.where("node is not null").select("least", "node").distinct().groupBy("least").count()
    sets, shared = groups.agg(F.sum("count"), F.sum(F.when(F.col("count") > 1, F.col("count")))).first()
    return min(1.0, 2 * (shared or 0) / sets) if sets else 0.0


def index_rows(documents: DataFrame, words: int, percent: int, crowded: float) -> DataFrame:
    """signature and node; a set that a task meets again is entered once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts, nodes, held = [], [], 0
            for members in sets_of(batch.column("text"), words):
                if (name := name_of(members)) in seen:
                    continue
                seen.add(name)
                parts.append(signatures(members, percent, crowded))
                nodes.append(name)
                held += len(parts[-1])
                if held > 200_000:
                    yield rows(parts, nodes)
                    parts, nodes, held = [], [], 0
            if held:
                yield rows(parts, nodes)

    def rows(parts: list[np.ndarray], nodes: list[int]) -> pa.RecordBatch:
        own = np.repeat(np.array(nodes, dtype=np.int64), [len(p) for p in parts])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(own)], ["signature", "node"])

    return documents.select("text").mapInArrow(run, "signature long, node long")


def meetings(index: DataFrame) -> DataFrame:
    """Rows of `index` whose signature several nodes have, with the smallest of them as `first`.

    Reads sorted rows as a stream and keeps one row at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told = None, False  # the last signature's first row, and whether it is out
        for batch in batches:
            signature, node = (batch.column(c).to_numpy() for c in ("signature", "node"))
            if not len(signature):
                continue
            again = held is not None and held[0] == signature[0]
            if held is not None:
                signature, node = np.append(held[0], signature), np.append(held[1], node)
            start = np.append(True, signature[1:] != signature[:-1])
            first = node[np.maximum.accumulate(np.where(start, np.arange(len(node)), 0))]
            other = node != first
            group = np.cumsum(start) - 1
            met = np.bincount(group, weights=other) > 0
            keep = met[group] & (start | other)
            if told:
                keep[0] = False
            last = np.flatnonzero(start)[-1]
            told = bool(met[-1]) or told and again and last == 0
            held = (signature[last], node[last])
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (signature, node, first)], ["signature", "node", "first"])

    ordered = index.repartition("signature").sortWithinPartitions("signature", "node")
    return settled(ordered.mapInArrow(run, "signature long, node long, first long"), "meetings")


def different_buckets(met: DataFrame) -> DataFrame:
    """signature and node of one bucket of each set of nodes: copies share most of their segments, so many buckets hold the same nodes."""
    own = F.xxhash64("node")
    buckets = met.groupBy("signature").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("low"), F.max("node").alias("high"),
        F.sum(F.shiftright(own, 32)).alias("upper"), F.sum(own.bitwiseAND((1 << 32) - 1)).alias("lower"),
    )
    kept = buckets.groupBy("size", "low", "high", "upper", "lower").agg(F.min("signature").alias("signature")).select("signature")
    return settled(met.select("signature", "node").join(kept, "signature"), "buckets")


def sets_that_met(documents: DataFrame, met: DataFrame, words: int) -> DataFrame:
    """node, n_shingles, members (sorted, packed) and sketch of every node in `met`."""
    bits = documents.sparkSession.sparkContext.broadcast(presence(met, "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for members in sets_of(batch.column("text"), words):
                name = name_of(members)
                if name not in seen and may_hold(bits.value, np.array([name], dtype=np.int64).view(np.uint64))[0]:
                    seen.add(name)
                    found.append({"node": name, "n_shingles": len(members), "members": packed(members), "sketch": sketch(members)})
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema([("node", pa.int64()), ("n_shingles", pa.int64()), ("members", pa.binary()), ("sketch", pa.binary())]))

    rows = documents.select("text").mapInArrow(run, "node long, n_shingles long, members binary, sketch binary")
    return settled(rows.dropDuplicates(["node"]), "sets")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are alike enough.

    A set moves once for each of its pairs. They are compared in parts, in
    each of which no more moves than all sets together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = (unpacked(v.as_py()) for v in (x, y))
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own = lambda node, members: sets.select(F.col("node").alias(node), F.col("members").alias(members))
    size = sets.select(F.col("node").alias("a"), "n_shingles")
    parts = ceil((pairs.join(size, "a").agg(F.sum("n_shingles")).first()[0] or 1) / (sets.agg(F.sum("n_shingles")).first()[0] or 1))
    part = F.pmod(F.xxhash64("a", "b"), F.lit(parts))
    compared = [
        settled(pairs.where(part == i).join(own("a", "x"), "a").join(own("b", "y"), "b").mapInArrow(run, "a long, b long"), "links")
        for i in range(parts)
    ]
    return reduce(DataFrame.union, compared)


def open_pairs(met: DataFrame, sets: DataFrame, labels: DataFrame, nearest: bool, percent: int) -> DataFrame:
    """Pairs that met, aren't known to be connected and by size and sketch may be alike.

    With nearest=True only each set's nearest candidate of its bucket. A large
    bucket is cut into parts, and every two parts are compared as one cell.
    """
    label = F.coalesce("label", "node")
    named = met.select("signature", "node").join(labels, "node", "left").select("signature", "node", label.alias("label"))
    mixed_buckets = (
        named.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low <> high").select("signature", F.ceil(F.col("size") / CELL).cast("int").alias("parts"))
    )
    mixed_buckets = settled(mixed_buckets, "buckets")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(part, j) * F.col("parts") + F.greatest(part, j))
    rows = (
        named.join(mixed_buckets, "signature").withColumn("cell", F.explode(cells))
        .join(sets.select("node", "n_shingles", "sketch"), "node")
        .repartition("signature", "cell").sortWithinPartitions("signature", "cell")
        .select("signature", "cell", "node", "label", "n_shingles", "sketch")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            signature, cell = table["signature"].to_numpy(), table["cell"].to_numpy()
            cuts = np.flatnonzero((signature[1:] != signature[:-1]) | (cell[1:] != cell[:-1])) + 1
            held = table.slice(cuts[-1] if len(cuts) else 0)
            if len(cuts):
                yield candidates(table.slice(0, cuts[-1]), np.append(0, cuts), nearest, percent)
        if held is not None and len(held):
            yield candidates(held, np.array([0, len(held)]), nearest, percent)

    return settled(rows.mapInArrow(run, "a long, b long").distinct(), "pairs")


def candidates(table: pa.Table, cuts: np.ndarray, nearest: bool, percent: int) -> pa.RecordBatch:
    node, label, size = (table[c].to_numpy() for c in ("node", "label", "n_shingles"))
    sketches = table["sketch"].to_pylist()
    ends = np.cumsum([0, *[len(s) // 8 for s in sketches]])
    words = np.frombuffer(b"".join(sketches), dtype=np.uint64)
    found = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        bits = same_width(words, ends[start : end + 1])
        for top in range(start, end, 256):
            i, j = slice(top, min(end, top + 256)), slice(start, end)
            apart = np.zeros((i.stop - i.start, end - start), dtype=np.uint16)
            for column in bits.T:
                apart += np.bitwise_count(column[top - start : i.stop - start, None] ^ column)
            a, b = size[i, None], size[None, j]
            fits = (label[i, None] != label[None, j]) & (apart <= most_apart(a + b, percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            if nearest:
                at = np.where(fits, apart, SKETCH[1] + 1).argmin(axis=1)
                x = np.flatnonzero(fits[np.arange(len(at)), at])
                y = at[x]
            else:
                x, y = np.nonzero(fits & (node[i, None] < node[None, j]))
            found.append(np.stack([node[i][x], node[j][y]]))
    pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1) if found else np.empty((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def near_copies(documents: DataFrame, words: int = WORDS, percent: int = ALIKE) -> DataFrame:
    """id, n_shingles and component_id for every row of `documents` (id of an orderable type, text).

    Documents are linked if the Jaccard similarity of their shingles of so
    many `words` is at least `percent`.
    component_id is the smallest id that the document is connected with by
    links, itself included. Null and wordless texts have no shingles and stay
    alone. Documents with equal sets are linked, so repeated rows share a
    component; null ids count as the smallest only among themselves.
    """
    names = set_names(documents, words)
    met = meetings(index_rows(documents, words, percent, round(crowded_share(names), 2)))
    sets = sets_that_met(documents, met, words)
    voted = met.where("node <> first").groupBy("node", "first").count().groupBy("node").agg(F.max_by("first", F.struct("count", "first")).alias("first"))
    links = alike(voted.select(F.col("first").alias("a"), F.col("node").alias("b")), sets, percent)
    labels = settled(components(links), "labels")
    buckets = different_buckets(met)
    for nearest in (True, False):
        pairs = open_pairs(buckets, sets, labels, nearest, percent)
        if pairs.isEmpty():
            break
        links = links.union(alike(pairs, sets, percent))
        labels = settled(components(links), "labels")
    own = names.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    named = settled(own.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "nodes")
    least = named.groupBy("label").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("size"))
    nodes = attach(named, least, "label", F.col("node"), "size", max(1, named.count())).select("node", "component_id", "copies")
    found = attach(names, settled(nodes, "nodes"), "node", F.xxhash64("id"), "copies", max(1, names.count()))
    return found.select("id", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    documents = read_table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_copies(documents, words=4, percent=85).withColumnRenamed("id", "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns.

    Copies share 80 % of their runs of five words, as where a tenth of a text was replaced.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    found = near_copies(docs.select(key.alias("id"), "text"), words=5, percent=80)
    kept = found.where("id = component_id").select("id.doc", "id.hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("_hash") == F.col("hash"))
    joined = docs.withColumn("_hash", F.xxhash64("text")).join(kept, same)
    return joined.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)
