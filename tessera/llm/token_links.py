"""Which tokens of two vocabularies stand for the same text, from inverted bitmaps.

Both tokenizers cut every text into pieces of bytes. Tokens whose bytes
overlap are linked. The index has, for each pair of linked tokens and block of
documents, compressed bitmaps: plane k holds the documents whose number of
links has bit k set. Together they say which documents hold the pair, and are
counted for the whole corpus. The counts then go back through the same
bitmaps to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.shared import written
from tessera.llm.tokens import byte_of_letter
from tessera.sources.tables import read_table

WHITE = "\t-\r \x85\xa0  -     　"
WHITE_SPACE = frozenset(chr(c) for c in range(0x3001) if re.match(f"[{WHITE}]", chr(c)))
# The public split pattern of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From a space or line end up to the next one that follows a letter or sign.
SEGMENT = f"[ \n][{WHITE}]*[^{WHITE}]*(?:(?![ \n])[{WHITE}]+[^{WHITE}]*)*"
BLOCK_BITS = 12
BLOCK_BYTES = 12_000_000
DOCUMENT = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
POSTING = {"a": pa.int32(), "b": pa.int32(), "documents": pa.int64(), "planes": pa.binary()}
SCORE = "block long, place long, n_best long, count_sum long"


def read_file(name: str, path: str | None) -> bytes:
    """A tokenizer file's content; by default that of this name in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Segments:
    """The tokens, groups and links of short stretches of text, each worked out once.

    No token of either kind reaches over a space or line end that follows a
    letter or sign, so texts are cut there. Vocabularies for which that
    doesn't hold take each text as one stretch. The byte-level vocabulary must
    number its tokens in the order in which they are merged.
    """

    def __init__(self, byte_level: bytes, pieces: bytes, most: int = 400_000):
        self.most = most
        letters, model = byte_of_letter(), json.loads(byte_level)
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_ordinary
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.spelling = a_bytes, b_bytes
        self.size = [np.array([len(t) for t in own]) for own in self.spelling]
        # A token's number with what follows it in the listing: more of its side, the other side or next group, the next segment.
        self.listed = [f"{i}{end}" for own, after in ((a_bytes, ",|"), (b_bytes, ",;\n")) for end in after for i in range(len(own))]
        apart = not any(re.search("[^▁]▁|\n", n) for n in names)
        self.cut = re.compile(SEGMENT).findall if apart else lambda text: [text]
        self.space = self.b.piece_to_id("▁")
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = array("q")  # tokens of a, tokens of b, groups and links of each segment
        self.broken: set[int] = set()
        self.links = array("q")  # of all segments, one after the other
        self.ends = array("q", [0])

    def encoded(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of both kinds. The second tokenizer puts a space before what it gets."""
        if text[0] == " ":
            return self.a(text), self.b.encode(text[1:]) or [self.space]
        return self.a(text), self.b.encode(text)[1:]

    def add(self, segments: list[str]) -> None:
        """Work out new segments, together where each ends in a letter or sign."""
        alone = [s for s in segments if s[-1] in WHITE_SPACE]
        together = [s for s in segments if s[-1] not in WHITE_SPACE] if alone else segments
        for run in ([together] if together else []) + [[s] for s in alone]:
            if not self.align(run):
                for segment in run if len(run) > 1 else ():
                    self.align([segment])

    def align(self, run: list[str]) -> bool:
        """Enter a run of segments; False if its tokens don't spell it out, when a single segment is entered as broken."""
        raw = "".join(run).encode()
        tokens = self.encoded("".join(run))
        if any(b"".join([own[i] for i in ids]) != raw for own, ids in zip(self.spelling, tokens, strict=True)):
            if len(run) == 1:
                self.ids[run[0]] = len(self.groups)
                self.broken.add(len(self.groups))
                self.groups.append("")
                self.counts.extend((0, 0, 0, 0))
                self.ends.append(len(self.links))
            return False
        a, b = (np.array(ids, dtype=np.int64) for ids in tokens)
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self.size, (a, b), strict=True))
        # Tokens overlap in the bytes up to one end of either, and in no others.
        ends = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        segment_ends = np.cumsum([len(s.encode()) for s in run])
        upto = np.stack([np.searchsorted(e, segment_ends, "right") for e in (end_a, end_b, both, ends)], axis=1)
        self.counts.frombytes(np.diff(upto, axis=0, prepend=0).astype(np.int64).tobytes())
        self.ends.frombytes((len(self.links) + upto[:, 3]).astype(np.int64).tobytes())
        self.links.frombytes((a[at_a] << 32 | b[at_b]).tobytes())
        n_a, n_b = len(self.size[0]), len(self.size[1])
        last_b = np.isin(end_b, both, assume_unique=True).astype(np.int64) + np.isin(end_b, segment_ends, assume_unique=True)
        code = np.concatenate([a + n_a * np.isin(end_a, both, assume_unique=True), 2 * n_a + b + n_b * last_b])
        group = np.concatenate([2 * np.searchsorted(both, end_a), 2 * np.searchsorted(both, end_b) + 1])
        text = "".join([self.listed[i] for i in code[np.argsort(group, kind="stable")].tolist()])
        self.ids.update(zip(run, range(len(self.groups), len(self.groups) + len(run)), strict=True))
        self.groups += text[:-1].split("\n")
        return True

    def of(self, text: str | None) -> list[int]:
        """The numbers of a text's segments; none for a text that the tokens don't spell out."""
        if not text:
            return []
        found = self.cut(" " + text)
        numbers = [self.ids.get(s) for s in found]
        if None in numbers:
            self.add(list(dict.fromkeys([s for s, n in zip(found, numbers, strict=True) if n is None])))
            numbers = [self.ids[s] for s in found]
        return [] if self.broken and not self.broken.isdisjoint(numbers) else numbers


def postings(segments: Segments, documents: np.ndarray, numbers: np.ndarray) -> dict[str, np.ndarray | list]:
    """The block's bitmaps by pair of tokens, for segment numbers[i] standing in documents[i].

    A word of `planes` holds the bits of 16 documents in its low half and
    where they belong in the high half: the plane, then the place in the block.
    """
    links, ends = (np.frombuffer(x, dtype=np.int64) for x in (segments.links, segments.ends))
    both, times = np.unique(numbers << BLOCK_BITS | documents, return_counts=True)
    segment, document = both >> BLOCK_BITS, both & (1 << BLOCK_BITS) - 1
    n = ends[segment + 1] - ends[segment]
    at = np.repeat(ends[segment] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs, place = np.unique(links, return_inverse=True)
    key = place[at] << BLOCK_BITS | np.repeat(document, n)
    order = np.argsort(key)
    key, times = key[order], np.repeat(times, n)[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    key, times = key[start], np.add.reduceat(times, start) if len(start) else times
    pair, document = key >> BLOCK_BITS, key & (1 << BLOCK_BITS) - 1
    words = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        has = times >> plane & 1 == 1
        words.append(np.stack([pair[has] << 16 | plane << BLOCK_BITS - 4 | document[has] >> 4, 1 << (document[has] & 15)]))
    where, bits = np.concatenate(words, axis=1) if words else np.zeros((2, 0), np.int64)
    order = np.argsort(where, kind="stable")
    where, bits = where[order], bits[order]
    start = np.flatnonzero(np.append(True, where[1:] != where[:-1])[: len(where)])
    where, bits = where[start], np.bitwise_or.reduceat(bits, start) if len(start) else bits
    used, size = np.unique(pair, return_counts=True)
    packed = ((where & 0xFFFF) << 16 | bits).astype("<u4").tobytes()
    cuts = (4 * np.searchsorted(where >> 16, np.append(used, len(pairs)))).tolist()
    return {
        "a": (pairs[used] >> 32).astype(np.int32), "b": (pairs[used] & 0xFFFFFFFF).astype(np.int32), "documents": size,
        "planes": [packed[i:j] for i, j in zip(cuts, cuts[1:], strict=False)],
    }


def link_index(documents: DataFrame, segments: Callable[[], Segments]) -> DataFrame:
    """Rows of two kinds: each document's own figures, and each block's bitmaps by pair of tokens (a, b)."""
    id_kind = documents.schema["id"].dataType.simpleString()
    schema = f"block long, place long, id {id_kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a int, b int, documents long, planes binary"

    def rows(ids: pa.Array, block: int, own: dict, columns: dict) -> pa.RecordBatch:
        n = len(next(iter(own.values())))
        every = {"block": pa.int64(), "place": pa.int64(), "id": ids.type} | DOCUMENT | POSTING
        own = own | {"block": np.full(n, block)}
        return pa.RecordBatch.from_arrays([pa.array(own[c], k) if c in own else pa.nulls(n, k) for c, k in every.items()], list(every))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = segments()
        block = TaskContext.get().partitionId() << 32
        held: list[np.ndarray] = []
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            found = postings(known, np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate(held))
            for top in range(0, len(found["a"]), 50_000):
                yield rows(ids, block, {c: v[top : top + 50_000] for c, v in found.items()}, POSTING)
            if len(known.groups) > known.most:
                known.clear()

        for batch in batches:
            ids = batch.column("id")
            own: dict[str, list] = {c: [] for c in ("place", "id", *DOCUMENT)}

            def told() -> pa.RecordBatch:
                out = rows(ids, block, {c: list(v) for c, v in own.items()}, DOCUMENT)
                for column in own.values():
                    column.clear()
                return out

            for one, text in zip(ids.to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                numbers = known.of(text)
                at = np.array(numbers, dtype=np.int64)
                counts = np.frombuffer(known.counts, dtype=np.int64).reshape(-1, 4)[at].sum(axis=0).tolist() if numbers else [0] * 4
                listed = hashlib.sha256(";".join([known.groups[i] for i in numbers]).encode()).hexdigest() if numbers else ""
                for column, value in zip(own, (len(held), one, *counts, listed), strict=True):
                    own[column].append(value)
                held.append(at)
                size += len(text or "")
                if len(held) == 1 << BLOCK_BITS or size > BLOCK_BYTES:
                    yield told()
                    yield from close()
                    held, size, block = [], 0, block + 1
            if own["place"]:
                yield told()
        if held:
            yield from close()

    return written(documents.select("id", "text").mapInArrow(run, schema), "links")


def scores(found: pa.Table) -> pa.Table:
    """What the counts of a block's pairs (`count`, `best`) add up to in each of its documents."""
    planes = found["planes"].to_pylist()
    words = np.frombuffer(b"".join(planes), dtype="<u4").astype(np.int64)
    n = np.array([len(p) // 4 for p in planes])
    count, best = (np.repeat(found[c].to_numpy().astype(np.int64), n) for c in ("count", "best"))
    plane, first = words >> 16 + BLOCK_BITS - 4, (words >> 16 & (1 << BLOCK_BITS - 4) - 1) << 4
    sums = np.zeros((2, 1 << BLOCK_BITS), dtype=np.int64)
    for bit in range(16):
        has = words >> bit & 1 == 1
        for total, value in zip(sums, (best, count), strict=True):
            np.add.at(total, first[has] + bit, value[has] << plane[has])
    used = np.flatnonzero(sums[1])
    return pa.table({"block": np.full(len(used), found["block"][0].as_py()), "place": used, "n_best": sums[0][used], "count_sum": sums[1][used]})


def token_links(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The links of every row of `documents` (id, text), and the table of linked token pairs.

    `byte_level` and `pieces` are the paths of a byte-level BPE file (tokens a)
    and a SentencePiece model (tokens b); by default byte_bpe_50k.json and
    piece_bpe_32k.model of the folder TOKENIZER_DIR. A space is put before each text.

    Per document: id, its tokens n_a and n_b, n_groups of them that cover the
    same bytes, n_links, of which n_best join a token a to one of the tokens b that
    it meets in the most documents, count_sum over the links of the number of
    documents that hold the pair, and groups_sha256, the hash of
    `a1,a2|b1;a3|b2,b3`. Texts that are null, empty or not spelled out by their
    tokens have zeros and ''. Repeated rows and ids stay as they are; each row
    counts as a document. Other columns are ignored.

    Per pair: a, b, count of documents and best. No rows give two empty tables.
    """
    files = documents.sparkSession.sparkContext.broadcast((read_file("byte_bpe_50k.json", byte_level), read_file("piece_bpe_32k.model", pieces)))
    index = link_index(documents, lambda: Segments(*files.value))
    counts = index.where("a is not null").groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    pairs = written(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    scored = index.where("a is not null").select("block", "a", "b", "planes").join(pairs, ["a", "b"]).select("block", "planes", "count", "best")
    per_document = scored.groupBy("block").applyInArrow(scores, SCORE)
    own = index.where("place is not null").select("block", "place", "id", *DOCUMENT)
    found = own.join(per_document, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return found.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), pairs


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    documents = read_table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return token_links(documents)[0].withColumnRenamed("id", "doc_id")
