"""Byte-level BPE encoding and decoding by speculation and verification.

A word's tokens are first guessed as the longest vocabulary entries from left to right. A guess
is the exact BPE result if and only if, for every pair of neighbouring tokens, no merge across
their border would have come before the merges that built them; this is checked for all pairs of
many words at once. Only words that fail are merged step by step. Every distinct word is encoded
once per task and slice, whatever its frequency.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cohortlens.llm.words import text_slices

# Memory for the words whose tokens a task remembers; beyond it, it starts to remember anew.
REMEMBERED_BYTES = 32 << 20
# What a remembered word takes besides its bytes and ids.
WORD_OVERHEAD = 150
# Text that is encoded at a time; its arrays take many times as much.
ENCODED_BYTES = 512 << 10
# From so many bytes on, a word is merged by itself; its cost then grows little faster than its length.
LONG_WORD = 256
NEVER = 1 << 40

LETTER, NUMBER, SPACE, OTHER, BREAK = range(5)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(1)
def character_classes() -> np.ndarray:
    """For each code point, whether word splitting takes it as letter, number, space or other.

    Asks the tokenizers library's own regular expressions, whose Unicode version counts.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        rest = Split(Regex(pattern), "removed")
        for first in range(0, 0x110000, 2048):
            if not 0xD800 <= first < 0xE000:  # surrogates are no characters
                matched = np.ones(2048, bool)
                for _, (start, end) in rest.pre_tokenize_str("".join(map(chr, range(first, first + 2048)))):
                    matched[start:end] = False
                classes[first : first + 2048][matched] = kind
    return classes


def word_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words of a text begin, for texts joined by single BREAK positions.

    Words are runs of letters, of numbers or of other characters, each with one space before it
    if there is one; English contractions such as 's or 'll; and the white space that is left.
    """
    n = len(points)
    before = np.concatenate(([BREAK], classes[:-1]))
    after = np.concatenate((classes[1:], [BREAK]))
    start = (classes != before) | (classes == BREAK)
    spaces = classes == SPACE
    # The last white space before a word parts from the run; a plain space joins that word.
    last = spaces & (after != SPACE) & (after != BREAK)
    start |= last
    joined = np.concatenate(([False], (last & (points == 0x20))[:-1]))
    start &= ~joined
    quotes = np.flatnonzero((points == 0x27) & start & (after == LETTER))
    if len(quotes):
        one = points[np.minimum(quotes + 1, n - 1)]
        two = np.where(quotes + 2 < n, points[np.minimum(quotes + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        ends = np.concatenate((quotes[short] + 2, quotes[long] + 3))
        start[np.concatenate((quotes[short] + 1, quotes[long] + 1))] = False
        ends = ends[ends < n]
        # What follows a contraction starts a word, unless it is a space that starts one anyway.
        start[ends] = True
    return np.flatnonzero(start)


class BytePairEncoder:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, alphabet = spec["model"], byte_alphabet()
        unsupported = [
            spec.get("normalizer"), model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"),
            model.get("dropout"), (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel",
            (spec.get("pre_tokenizer") or {}).get("add_prefix_space"), model.get("ignore_merges"),
            any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        vocabulary = {as_bytes(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        texts = [b""] * size
        for token, i in vocabulary.items():
            texts[i] = token
        for token, i in self.special.items():
            texts[i] = token.encode()
        self.texts = pa.array(texts, pa.binary())
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self._read_merges(model["merges"], as_bytes, vocabulary, size)
        self._build_trie(vocabulary)
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def _read_merges(self, merges, as_bytes, vocabulary, size) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[as_bytes(a)] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[as_bytes(b)] for _, b in pairs], np.int64)
        made = np.array([vocabulary[as_bytes(a) + as_bytes(b)] for a, b in pairs], np.int64)
        self.merges = {pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.made, self.size = made, size
        keys = left * size + right
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], order
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        # A token is sound if merging its own bytes gives that token and only one merge makes it.
        self.sound = np.bincount(made, minlength=size) <= 1
        self.sound[made] &= self.compatible(left, right, np.arange(len(made)))
        for a, b, c in zip(left, right, made):
            self.sound[c] &= self.sound[a] and self.sound[b]

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens a, b stay apart when their joined bytes are merged in rank order.

        Undoes the merges that built them, latest first, and looks at each pair that met at
        the border for a merge that would have come before the one just undone.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        limit = np.broadcast_to(limit, a.shape).astype(np.int64)
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            clash = (self.merge_keys[at] == keys) & (self.merge_ranks[at] < limit)
            apart[open_[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            a, b, ra, rb, open_ = a[go], b[go], ra[go], rb[go], open_[go]
            undo_left = ra > rb
            # Of equal merges the leftmost comes first: one at the border comes after a merge
            # on its left and before one on its right.
            limit = np.where(undo_left, ra, rb + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return apart

    def _build_trie(self, vocabulary: dict[bytes, int]) -> None:
        """Every token prefix is a node; an edge's key is its node times 256 plus the next byte."""
        nodes, edges, token = {b"": 0}, {}, [-1]
        for text, i in vocabulary.items():
            for end in range(1, len(text) + 1):
                if text[:end] not in nodes:
                    edges[nodes[text[: end - 1]] * 256 + text[end - 1]] = nodes[text[:end]] = len(token)
                    token.append(-1)
            token[nodes[text]] = i
        self.edge_keys = np.array(sorted(edges), np.int64)
        self.edge_nodes = np.array([edges[k] for k in self.edge_keys.tolist()], np.int64)
        self.node_token = np.array(token, np.int64)
        self.token_bytes = np.zeros(self.size, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def longest_tokens(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each position of ``data``, the longest token that starts there and ends by ``ends``."""
        best = np.array(self.byte_ids, np.int64)[data]
        at, node = np.arange(len(data)), np.zeros(len(data), np.int64)
        depth = 0
        while len(at):
            keys = node * 256 + data[at + depth]
            edge = np.minimum(np.searchsorted(self.edge_keys, keys), len(self.edge_keys) - 1)
            found = self.edge_keys[edge] == keys
            at, node = at[found], self.edge_nodes[edge[found]]
            token = self.node_token[node]
            best[at[token >= 0]] = token[token >= 0]
            depth += 1
            inside = at + depth < ends[at]
            at, node = at[inside], node[inside]
        return best

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair; NEVER where there is none or an id is negative."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where((self.merge_keys[at] == keys) & (a >= 0) & (b >= 0), self.merge_ranks[at], NEVER)

    def merge_many(self, words: list[bytes]) -> list[np.ndarray]:
        """The exact merge procedure on words of similar length, one merge in each per step."""
        width = max(map(len, words))
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = np.array(self.byte_ids, np.int64)[data]
        ids[np.arange(width) >= np.fromiter(map(len, words), np.int64, len(words))[:, None]] = -1
        ranks = np.full(ids.shape, NEVER, np.int64)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        out: list[np.ndarray] = [ids[0]] * len(words)
        row = np.arange(len(words))
        while len(row):
            j = ranks.argmin(1)
            lowest = ranks[np.arange(len(row)), j]
            done = lowest == NEVER
            for i, tokens in zip(row[done].tolist(), ids[done]):
                out[i] = tokens[tokens >= 0]
            row, ids, ranks, j, lowest = row[~done], ids[~done], ranks[~done], j[~done], lowest[~done]
            if not len(row):
                break
            k = np.arange(len(row))
            ids[k, j] = self.made[lowest]
            # Each row loses the second token of its merged pair, and with it one rank.
            keep = np.arange(ids.shape[1]) != (j + 1)[:, None]
            ids, ranks = ids[keep].reshape(len(row), -1), ranks[keep].reshape(len(row), -1)
            following = np.where(j + 1 < ids.shape[1], ids[k, np.minimum(j + 1, ids.shape[1] - 1)], -1)
            ranks[k, j] = self.pair_ranks(ids[k, j], following)
            left = j > 0
            ranks[k[left], j[left] - 1] = self.pair_ranks(ids[k[left], j[left] - 1], ids[k[left], j[left]])
        return out

    def merge_long(self, word: bytes) -> np.ndarray:
        """The exact merge procedure on one long word, with a heap of the pairs to merge."""
        ids = [self.byte_ids[b] for b in word]
        following, preceding = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := following[i]) >= 0 and (rank := self.merges.get((ids[i], ids[j]))) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], following[i] = int(self.made[rank]), -1, following[j]
            if following[j] >= 0:
                preceding[following[j]] = i
            offer(preceding[i])
            offer(i)
        return np.array([x for x in ids if x >= 0])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        longest = self.longest_tokens(np.frombuffer(b"".join(words), np.uint8), np.repeat(ends, lengths))
        # Speculate: follow the longest tokens through all words at once.
        taken, word, at = [], np.arange(len(words)), ends - lengths
        while len(word):
            taken.append((word, longest[at]))
            at = at + self.token_bytes[longest[at]]
            word, at = word[at < ends[word]], at[at < ends[word]]
        word_of, ids = (np.concatenate(x) for x in zip(*taken))
        order = np.argsort(word_of, kind="stable")
        word_of, ids = word_of[order], ids[order]
        # Verify: every token by itself and every pair of neighbours.
        good = np.bincount(word_of, ~self.sound[ids], len(words)) == 0
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        good[word_of[inner[~self.compatible(ids[inner], ids[inner + 1])]]] = False
        first = np.searchsorted(word_of, np.arange(len(words) + 1)) * 4
        flat = ids.astype("<u4").tobytes()
        out = [flat[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        failed = np.flatnonzero(~good)
        failed = failed[np.argsort(lengths[failed], kind="stable")]
        for some in np.split(failed, np.flatnonzero(np.diff(lengths[failed] // 8)) + 1):
            if not len(some):
                continue
            if lengths[some[0]] < LONG_WORD:
                exact = self.merge_many([words[i] for i in some])
            else:
                exact = map(self.merge_long, [words[i] for i in some])
            for i, tokens in zip(some.tolist(), exact):
                out[i] = tokens.astype("<u4").tobytes()
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. A null has none."""
        parts, breaks, special = [], [], []
        for text in texts:
            last = 0
            for hit in self.special_pattern.finditer(text or ""):
                parts.append(text[last : hit.start()])
                special.append(self.special[hit[0]])
                last = hit.end()
            parts.append((text or "")[last:])
            special.append(-1)
        joined = "\0".join(parts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        classes = character_classes()[points]
        classes[breaks] = BREAK
        starts = word_starts(points, classes)
        # A word's first byte: its first character, and the further bytes of the wide ones before it.
        wide = np.flatnonzero(points >= 0x80)
        further = np.cumsum(1 + (points[wide] >= 0x800).astype(np.int64) + (points[wide] >= 0x10000))
        offsets = np.append(starts, len(points))
        offsets += np.concatenate(([0], further))[np.searchsorted(wide, offsets)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined.encode())]
        ).dictionary_encode()
        codes, vocabulary = words.indices.to_numpy(zero_copy_only=False), words.dictionary.to_pylist()
        encoded = self._remember(vocabulary)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        first = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(encoded), "<u4")
        is_break = classes[starts] == BREAK
        special = np.array(special, np.int64)
        n = lengths[codes]
        n[is_break] = special >= 0
        at = np.repeat(first[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        marks = (np.cumsum(n) - n)[is_break][special >= 0]
        at[marks] = 0
        ids = flat[at] if len(flat) else np.zeros(len(at), np.uint32)
        ids[marks] = special[special >= 0]
        ends = np.cumsum(n)[is_break][special < 0]
        return ids, np.diff(ends, prepend=0)

    def forget(self) -> None:
        """Free the memory of words encoded so far."""
        self.remembered: dict[bytes, bytes] = {}
        self.remembered_bytes = 0

    def _remember(self, vocabulary: list[bytes]) -> list[bytes]:
        new = [w for w in vocabulary if w not in self.remembered]
        encoded = self.encode_words(new)
        self.remembered.update(zip(new, encoded))
        self.remembered_bytes += sum(map(len, new)) + sum(map(len, encoded)) + WORD_OVERHEAD * len(new)
        found = [self.remembered[w] for w in vocabulary]
        if self.remembered_bytes > REMEMBERED_BYTES:
            self.forget()
        return found

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[str]:
        """The texts that runs of ids stand for; bytes that are not UTF-8 give U+FFFD."""
        tokens = self.texts.take(pa.array(ids.astype(np.int64))).cast(pa.large_binary())
        offsets = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset : tokens.offset + len(tokens) + 1]
        data, ends = memoryview(tokens.buffers()[2] or b""), np.concatenate(([0], np.cumsum(counts)))
        for a, b in zip(offsets[ends[:-1]].tolist(), offsets[ends[1:]].tolist()):
            yield bytes(data[a:b]).decode("utf-8", "replace")


@lru_cache(2)
def _encoder(name: str) -> BytePairEncoder:
    return BytePairEncoder(SparkFiles.get(name))


def _encoded(batches: Iterable[pa.RecordBatch], encoder: BytePairEncoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a task's rows with the ids of their texts and how many each text has.

    The worker process outlives the task, so the words remembered for it are freed at its end.
    """
    try:
        for part in text_slices(batches, max_bytes=ENCODED_BYTES):
            yield part, *encoder.encode(part.column("text").to_pylist())
    finally:
        encoder.forget()


def encode_texts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the id, ``token_ids`` (array of int) and ``decoded`` (string) of each row, as the
    tokenizer file defines them: special tokens written out in a text become that token, nothing
    is added, cut or padded. Null and empty texts have no tokens. Rows keep their number, also
    repeated ones; other columns are left out, so clashing names do not matter. The tokenizer
    file is sent to the executors, which need no copy of their own.
    """
    name = _share(docs.sparkSession, tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for part, ids, counts in _encoded(batches, encoder):
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), tokens, pa.array(encoder.decode(ids, counts), pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string").withColumnRenamed("doc_id", doc_id)


def token_digests(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of every row.

    Ids are hashed as little-endian unsigned 32-bit integers, texts as UTF-8. Made in the tasks
    that encode, so neither ids nor texts leave them. Rows are treated as in ``encode_texts``.
    """
    name = _share(docs.sparkSession, tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for part, ids, counts in _encoded(batches, encoder):
            ends, data = np.cumsum(counts), ids.astype("<u4")
            of_ids = [hashlib.sha256(data[b - n : b]).hexdigest() for b, n in zip(ends.tolist(), counts.tolist())]
            of_texts = [hashlib.sha256(t.encode()).hexdigest() for t in encoder.decode(ids, counts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("doc_id", doc_id)


def _share(spark: SparkSession, tokenizer_file: str) -> str:
    """Send the tokenizer file to the executors under its own name."""
    spark.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
