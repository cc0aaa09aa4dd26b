"""Token ids in a compact binary table: canonical Huffman codes from global counts.

The ids of all documents are counted once; the counts give every id a codeword
of limited length. The table holds one row per document, in files that follow each
other in doc_id order and are sorted inside (rows that repeat an id by length, then
checksum, so that reruns agree):

* ``part``: the file's place in the order;
* ``payload``: the codewords, first bit first, filled up to whole bytes;
* ``n_tokens``, and ``checkpoints``: the bit offset of every 1024th id;
* ``ids_crc32``: the checksum of the ids as little-endian unsigned 32-bit integers.

Every stretch between checkpoints decodes on its own with one table lookup per
id, so a reader decodes thousands of stretches side by side. The codeword
lengths are stored beside the rows; canonical codes need nothing else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.llm.corpus import opens_space, read_table, spaced_words
from wagebasket.sources.tables import fresh_folder, materialize, table_root

STRETCH = 1024
REMEMBERED_WORDS = 600_000
ROWS = 2000
ORDER = ["doc_id", "n_tokens", "ids_crc32"]
ROW = "part int, doc_id long, n_tokens long, ids_crc32 long, checkpoints binary, payload binary"


class WordTokenizer:
    """The tokenizers library, asked once per word instead of once per occurrence.

    Ids are kept as bytes of ``kind``, the smallest unsigned integers that hold the
    vocabulary. Known words and their ids are two Arrow arrays side by side.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(names.values()) + 1, bool)  # ids whose text starts with a space
        self.opens[[i for name, i in names.items() if name.startswith("Ġ")]] = True
        self.kind = np.dtype("<u2" if len(self.opens) <= 65536 else "<u4")
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of " " + word for distinct words.

        Signs after letters are a piece of their own, so such words share their letters' ids.
        """
        stems = pc.utf8_rtrim(words, characters=punctuation)
        signed = pc.and_(pc.utf8_is_alpha(stems), pc.not_equal(stems, words))
        bases = pc.if_else(signed, stems, words).dictionary_encode()
        ids = self._base_ids(bases.dictionary).take(bases.indices)
        cut = zip(words.filter(signed).to_pylist(), pc.utf8_length(stems.filter(signed)).to_pylist())
        signs = pa.array([word[size:] for word, size in cut], pa.string()).dictionary_encode()
        ends = pa.array(self._encode(signs.dictionary.to_pylist()), pa.binary()).take(signs.indices)
        return pc.binary_join_element_wise(ids, pc.replace_with_mask(pa.array([b""] * len(words), pa.binary()), signed, ends), b"")

    def _base_ids(self, words: pa.Array) -> pa.Array:
        """Known or new ids of " " + word for distinct words; those beyond the limit are learned anew each time."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        ids = pa.concat_arrays([self.ids, self._learn(new.to_pylist())])
        place = at.fill_null(-1).to_numpy().copy()
        place[place < 0] = np.arange(len(self.words), len(ids))
        if len(self.words) < REMEMBERED_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, new]), ids
        return ids.take(pa.array(place))

    def _learn(self, words: list[str]) -> pa.Array:
        """Encode many words in one text and cut before each space; words with spaces inside go one by one."""
        out: list[bytes] = [b""] * len(words)
        joined = [i for i, w in enumerate(words) if " " not in w]
        for at in range(0, len(joined), 20000):
            rows = joined[at:at + 20000]
            data = self._encode([" " + " ".join([words[i] for i in rows])])[0]
            cuts = np.append(np.flatnonzero(self.opens[np.frombuffer(data, self.kind)]) * self.kind.itemsize, len(data)).tolist()
            for i, a, b in zip(rows, cuts[:-1], cuts[1:], strict=True):
                out[i] = data[a:b]
        apart = [i for i, w in enumerate(words) if " " in w]
        for i, ids in zip(apart, self._encode([" " + words[i] for i in apart])):
            out[i] = ids
        return pa.array(out, pa.binary())

    def _join(self, split: pa.ListArray) -> list[np.ndarray]:
        """Ids of texts that are split into words: distinct words are looked up and their ids copied to each occurrence."""
        edges, words = split.offsets.to_numpy(), split.flatten()
        coded, first = words.dictionary_encode(), words.take(pa.array(edges[:-1])).to_pylist()
        ids = pa.concat_arrays([self._look_up(coded.dictionary), pa.array(self._encode(first), pa.binary())])
        word = coded.indices.to_numpy().copy()
        word[edges[:-1]] = np.arange(len(first)) + len(coded.dictionary)
        every = ids.take(pa.array(word))
        ends = np.frombuffer(every.buffers()[1], np.int32)[edges] // self.kind.itemsize
        return np.split(np.frombuffer(every.buffers()[2] or b"", self.kind)[:ends[-1]], ends[1:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts. A text that spells out a special token is encoded in one go."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        rest = sorted(set(range(len(texts))).difference(whole))
        spaced = [i for i in rest if opens_space(texts[i])]
        simple = sorted(set(rest).difference(spaced))
        out: list[np.ndarray] = [np.zeros(0, self.kind)] * len(texts)
        for rows, encoded in [
                (whole, lambda: [np.frombuffer(i, self.kind) for i in self._encode([texts[i] for i in whole])]),
                (spaced, lambda: self._join(pa.array([spaced_words(texts[i]) for i in spaced], pa.list_(pa.string())))),
                (simple, lambda: self._join(pc.split_pattern(pa.array([texts[i] for i in simple], pa.string()), " ")))]:
            for i, ids in zip(rows, encoded() if rows else []):
                out[i] = ids
        return out


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokeniser of a file, kept per Python process."""
    return WordTokenizer(path)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best codeword lengths of at most ``limit`` bits for positive counts, by package merge."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < len(leaves))
        items = items[rank]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Code:
    """Canonical codewords from (id, length) pairs: shorter first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        room = np.left_shift(1, self.bits - lengths)  # table entries that start with the codeword
        start = np.cumsum(room) - room
        self.word, self.length = (np.zeros(int(ids.max(initial=0)) + 1, t) for t in (np.uint64, np.int64))
        self.word[ids], self.length[ids] = start >> (self.bits - lengths), lengths
        self.ids, self.lengths, self.room = ids, lengths, room

    def encode(self, docs: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints (bit offsets, unsigned 32-bit or 64-bit for huge documents) of each document."""
        counts = np.array([len(d) for d in docs])
        ids = np.concatenate(docs)
        length, word = self.length[ids], self.word[ids]
        end = np.cumsum(length)
        first = np.append(0, np.cumsum(counts))
        total = np.append(0, end)
        bits = total[first[1:]] - total[first[:-1]]
        base = np.append(0, np.cumsum(-(-bits // 8)))
        at = end - length + np.repeat(base[:-1] * 8 - total[first[:-1]], counts)
        out = np.zeros(int(base[-1]) // 8 + 2, np.uint64)
        if len(ids):
            cell, left = at >> 6, 64 - (at & 63) - length
            over = np.maximum(-left, 0).astype(np.uint64)
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            here = (word >> over) << np.maximum(left, 0).astype(np.uint64)
            out[cell[starts]] = np.bitwise_or.reduceat(here, starts)
            cut = np.flatnonzero(left < 0)
            out[cell[cut] + 1] |= word[cut] << (64 + left[cut]).astype(np.uint64)
        data = out.byteswap().tobytes()
        payloads = [data[a:b] for a, b in zip(base.tolist(), base[1:].tolist())]
        marks = [(at[a:b:STRETCH] - 8 * s).astype("<u8").tobytes()
                 for a, b, s in zip(first.tolist(), first[1:].tolist(), base.tolist())]
        return payloads, marks

    @property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length for every possible next ``bits`` bits."""
        fill = lambda x, t: np.append(np.repeat(x, self.room), np.zeros((1 << self.bits) - self.room.sum(), t)).astype(t)
        return fill(self.ids, np.uint32), fill(self.lengths, np.int64)


def decode(payloads: list[bytes], marks: list[bytes], counts: np.ndarray, code: Code) -> list[np.ndarray]:
    """Ids of each document; all stretches between checkpoints advance side by side."""
    ids, lengths = code.table
    data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    base = np.cumsum([0] + [len(p) for p in payloads])[:-1]
    stretches = -(-counts // STRETCH)
    at = np.frombuffer(b"".join(marks), "<u8").astype(np.int64) + np.repeat(base * 8, stretches)
    last = np.cumsum(stretches)[stretches > 0] - 1
    size = np.full(len(at), STRETCH)
    size[last] = (counts[stretches > 0] - 1) % STRETCH + 1
    order = np.argsort(-size, kind="stable")
    at, ordered = at[order], size[order]
    out = np.zeros((len(at), STRETCH), np.uint32)
    shift = np.uint32(32 - code.bits)
    for step in range(int(size.max(initial=0))):
        live = int(np.searchsorted(-ordered, -step, side="left"))
        now = at[:live]
        key = (window[now >> 3] << (now & 7).astype(np.uint32)) >> shift
        out[:live, step] = ids[key]
        now += lengths[key]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    flat = out[back][np.arange(STRETCH) < size[:, None]]
    return np.split(flat, np.cumsum(counts)[:-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, part_tokens: int = 16_000_000) -> None:
    """Encode every whole text and write ids under ``path``, each document closed by ``end_id``.

    A null text has the end id only. Documents are tokenised once; their ids wait
    in a scratch table while they are counted. The driver sees one count per id
    of the vocabulary. A part holds about ``part_tokens`` ids (some 25 MB).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        end = np.array([end_id], tokenizer.kind)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [np.append(i, end) for i in tokenizer.encode([t or "" for t in part["text"].to_pylist()])]
                yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                                       "ids_crc32": pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64()),
                                       "ids": pa.array([i.tobytes() for i in ids], pa.binary()),
                                       "width": pa.array([tokenizer.kind.itemsize] * len(ids), pa.int32())})

    def numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(i, f"<u{w}") for i, w in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                now = np.bincount(np.concatenate(numbers(batch)), minlength=len(total))
                now[:len(total)] += total
                total = now
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(seen), "n": pa.array(total[seen])})

    waiting = fresh_folder(f"{table_root(spark)}/scratch", "token-ids")
    docs.mapInArrow(tokenise, "doc_id long, n_tokens long, ids_crc32 long, ids binary, width int").write.option("compression", "zstd").parquet(waiting)
    ids = spark.read.parquet(waiting)
    counts = ids.select("ids", "width").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    numbered = counts["id"].to_numpy()
    lengths = code_lengths(counts["n"].to_numpy(), max(16, len(numbered).bit_length() + 1))
    spark.createDataFrame(list(zip(numbered.tolist(), lengths.tolist())), "id long, length int") \
        .coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(numbered, lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                docs_ids = numbers(part)
                payloads, marks = code.encode(docs_ids)
                yield pa.record_batch({
                    **{c: part[c] for c in ("part", *ORDER)}, "checkpoints": pa.array(marks, pa.binary()), "payload": pa.array(payloads, pa.binary())})

    parts = int(counts["n"].to_numpy().sum()) // part_tokens + 1
    ids.repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER).withColumn("part", F.spark_partition_id()) \
        .mapInArrow(pack, ROW).write.option("compression", "none").parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """part, doc_id and ids (little-endian unsigned 32-bit integers) of every document under ``path``."""
    lengths = spark.read.parquet(f"{path}/code").toArrow()
    numbered, bits = lengths["id"].to_numpy(), lengths["length"].to_numpy().astype(np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(numbered, bits)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = decode(part["payload"].to_pylist(), part["checkpoints"].to_pylist(), part["n_tokens"].to_numpy(), code)
                yield pa.record_batch({"part": part["part"], "doc_id": part["doc_id"],
                                       "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())})

    return spark.read.schema(ROW).parquet(f"{path}/ids") \
        .select("part", "doc_id", "n_tokens", "checkpoints", "payload").mapInArrow(unpack, "part int, doc_id long, ids binary")


def token_positions(tokens: DataFrame) -> DataFrame:
    """Where each document starts in the whole sequence: doc_id, start, n_tokens, ids_crc32."""
    rows = materialize(tokens.select("part", "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
                                     F.crc32("ids").alias("ids_crc32")), "token-counts")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        F.col("part"), F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("offset")), "part-offsets")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(parts, "part") \
        .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    path = fresh_folder(table_root(spark), "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id)
    return token_positions(read_token_files(spark, path))
