"""How the tokens of two tokenizers lie over each other in the same texts.

The spans that both tokenizers report say where most tokens end. Tokens that end inside a character
have no such span; their ends follow from the bytes that they stand for. Texts are cut before spaces
that follow a word, where tokens of both kinds always end, so each distinct stretch of a batch is
tokenized and aligned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.words import text_slices
from cohortlens.session import cut_lineage

SLICE_BYTES = 1 << 20
PACK_CHARS = 1 << 15
REMEMBERED_BYTES = 192 << 20
# Memory of a remembered stretch besides its bytes.
STRETCH_BYTES = 400
# Most linked token pairs that are sent to every task, 17 bytes each.
BROADCAST_PAIRS = 2_000_000
SPACE = "▁"
STRETCH = re.compile(r"(?<=\S)(?= \s*\S)")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with.

    Bytes that Latin-1 prints stand for themselves, the others for the characters from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(0x100)) - set(printed))
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


def exact_ends(ends: np.ndarray, reported: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end: as ``reported``, or counted on from the last such end.

    ``lengths`` are the bytes that each token stands for.
    """
    total = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(reported, np.arange(len(ends)), -1))
    return np.where(last >= 0, np.where(reported, ends, ends[last] + total - total[last]), total)


class Aligned(NamedTuple):
    """Numbers of tokens and groups of a stretch, its groups as text and its linked pairs as 64-bit integers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: bytes


class Aligner:
    """Both tokenizers, the bytes of their tokens, and what they made of the latest stretches."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        self.byte_level, self.pieces = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        alphabet, size = byte_alphabet(), self.byte_level.get_vocab_size()
        written = [self.byte_level.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = pa.array([bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in written], pa.large_binary())
        pieces = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        self.bytes_b = pa.array([self._piece_bytes(p) for p in pieces], pa.large_binary())
        self.names = [str(i) for i in range(max(len(written), len(pieces)))]
        # A piece with a space after other characters could join two stretches.
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.known: dict[str, Aligned | None] = {}
        self.size = 0

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE, " ").encode()

    def cut(self, text: str) -> list[str]:
        """Stretches of a text that begins with a space; tokens never cross from one to the next."""
        return STRETCH.split(text) if self.splits else [text]

    def tokens_a(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and ends of the byte-level tokens, or None if they don't spell the text."""
        encoded = self.byte_level.encode(text, add_special_tokens=False)
        ids = np.array(encoded.ids, np.int64)
        spans = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        ends = spans[:, 1]
        # Tokens of one character all report that character: only the last ends with it.
        reported = np.append(spans[1:, 0] >= ends[:-1], True)[: len(ends)]
        if len(data) != len(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            ends = np.concatenate(([0], np.cumsum(widths)))[ends]
        return self._spelled(self.bytes_a, ids, ends, reported, data)

    def tokens_b(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The same for the pieces; the library puts the first space before the text itself."""
        pieces = self.pieces.encode(text[1:], return_type="proto", num_threads=1).pieces
        ids, ends = np.array([p.id for p in pieces], np.int64), np.array([p.end for p in pieces], np.int64)
        # Spans follow each other. Of a character given as bytes, only the last byte has one.
        return self._spelled(self.bytes_b, ids, ends + 1, np.diff(ends, prepend=0) > 0, data)

    @staticmethod
    def _spelled(vocabulary: pa.Array, ids: np.ndarray, ends: np.ndarray, reported: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        tokens = vocabulary.take(pa.array(ids))
        offsets = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)
        if (tokens.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[: offsets[-1]] != data:
            return None
        return ids, exact_ends(ends, reported, np.diff(offsets))

    def align(self, stretches: list[str]) -> list[Aligned | None]:
        """Align distinct stretches; those aligned before are remembered within REMEMBERED_BYTES."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        pack, size = [], 0
        for stretch in stretches:
            if stretch in self.known:
                continue
            if not self.splits or stretch[-1].isspace():  # nothing may follow it
                self._align_pack([stretch])
                continue
            pack.append(stretch)
            size += len(stretch)
            if size > PACK_CHARS:
                self._align_pack(pack)
                pack, size = [], 0
        if pack:
            self._align_pack(pack)
        return [self.known[s] for s in stretches]

    def _align_pack(self, pack: list[str]) -> None:
        """Align stretches that read as one text."""
        parts, text = [s.encode() for s in pack], "".join(pack)
        data = b"".join(parts)
        a, b = self.tokens_a(text, data), self.tokens_b(text, data)
        if a is not None and b is not None:
            aligned = self._align_tokens(np.cumsum([len(p) for p in parts]), *a, *b)
            self.known.update(zip(pack, aligned, strict=True))
            self.size += sum(STRETCH_BYTES + len(f.groups) + len(f.links) for f in aligned) + len(data)
        elif len(pack) > 1:  # find the stretches that tokens can't spell
            self._align_pack(pack[: len(pack) // 2])
            self._align_pack(pack[len(pack) // 2 :])
        else:
            self.known[text] = None
            self.size += STRETCH_BYTES + len(data)

    def _align_tokens(self, stretch_ends: np.ndarray, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> list[Aligned]:
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b, of_cut = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b), np.searchsorted(stretch_ends, cuts)
        counts = [np.bincount(owners, minlength=len(stretch_ends)).tolist() for owners in (of_cut[group_a], of_cut[group_b], of_cut)]
        starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
        first, last = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a, "left")
        n = last - first
        link_b = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        links = (np.repeat(ids_a, n) * len(self.bytes_b) + ids_b[link_b]).tobytes()
        link_ends = 8 * np.cumsum(np.bincount(of_cut[group_a], n, len(stretch_ends))).astype(np.int64)
        # Written order: group by group, tokens of A before those of B.
        group, side = np.concatenate((group_a, group_b)), np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side, ids = group[order], side[order], np.concatenate((ids_a, ids_b))[order]
        changes = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        marks = np.where(changes, np.where(side == 0, "|", ";"), ",").tolist()
        written = [self.names[i] + mark for i, mark in zip(ids.tolist(), marks, strict=True)]
        token_ends = np.searchsorted(of_cut[group], np.arange(len(stretch_ends)), "right").tolist()
        spans = zip(*counts, [0, *token_ends], token_ends, [0, *link_ends.tolist()], link_ends.tolist())
        return [Aligned(a, b, g, "".join(written[i:j]).encode(), links[k:l]) for a, b, g, i, j, k, l in spans]


@lru_cache(1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_level_file), SparkFiles.get(piece_file))


def _align_slice(part: pa.RecordBatch, aligner: Aligner) -> list[pa.Array]:
    """Counts, groups and links of every text of a slice."""
    cut = [aligner.cut(" " + t) if t else [] for t in part.column("text").to_pylist()]
    n = np.array([len(c) for c in cut])
    coded = pa.array([s for c in cut for s in c], pa.large_string()).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found, doc = aligner.align(coded.dictionary.to_pylist()), np.repeat(np.arange(len(cut)), n)
    spelled = np.array([f is not None for f in found], bool)
    bad = np.bincount(doc, ~spelled[codes], len(cut)) > 0
    codes, doc = codes[~bad[doc]], doc[~bad[doc]]
    n[bad] = 0
    found = [f or Aligned(0, 0, 0, b"", b"") for f in found]
    counts = [np.bincount(doc, np.array([f[k] for f in found], np.int64)[codes], len(cut)).astype(np.int64) for k in range(3)]
    digests = []
    for lo, k in zip((np.cumsum(n) - n).tolist(), n.tolist()):
        written = b"".join([found[c].groups for c in codes[lo : lo + k].tolist()])
        digests.append(sha256(written[:-1]).hexdigest() if k else "")
    links = np.frombuffer(b"".join([found[c].links for c in codes.tolist()]), np.int64)
    of_doc = np.repeat(doc, np.array([len(f.links) // 8 for f in found], np.int64)[codes])
    # One sort of both: ids of pairs are below the number of all pairs.
    pairs = len(aligner.bytes_a) * len(aligner.bytes_b)
    of_doc, links = np.divmod(np.sort(of_doc * pairs + links), pairs)
    repeated = np.append(False, (links[1:] == links[:-1]) & (of_doc[1:] == of_doc[:-1]))[: len(links)]
    lists = []
    for which in (~repeated, repeated):
        offsets = np.concatenate(([0], np.cumsum(np.bincount(of_doc[which], minlength=len(cut)))))
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links[which])))
    return [*map(pa.array, counts), pa.array(np.bincount(of_doc, minlength=len(cut))), pa.array(digests, pa.string()), *lists]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a piece model with byte fallback (B).

    Both encode a space and the text, without special tokens. Offsets at which tokens of both end cut
    the tokens into groups. A token of A and one of B are linked if they share bytes. Returns the id,
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` of each row, ``groups_sha256`` (of ``a1,a2|b1;a3|b2``: ids
    by group), ``linked`` (each linked pair once, as id of A times the size of B's vocabulary plus id
    of B) and ``linked_again`` (the further links of such pairs), both in ascending order.

    Null and empty texts, and those that the tokens of A or B don't spell byte by byte, have zeros, empty
    lists and an empty digest. Repeated rows repeat; other columns are left out. Both files are sent to
    the executors.
    """
    for path in (byte_level_file, piece_file):
        docs.sparkSession.sparkContext.addFile(path)
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in (byte_level_file, piece_file)]
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "linked", "linked_again"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_align_slice(part, _aligner(*names))], ["doc_id", *columns])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, linked array<long>, linked_again array<long>"
    return rows.mapInArrow(run, schema).withColumnRenamed("doc_id", doc_id)


def count_pairs(aligned: DataFrame, piece_vocabulary: int) -> DataFrame:
    """How many texts link each pair, as ``n``; ``best`` is 1 if no pair with the same id of A has more."""
    counted = cut_lineage(aligned.select(F.explode("linked").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    a = F.expr(f"pair div {piece_vocabulary}")
    most = counted.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return counted.join(most, a == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def weigh_links(aligned: DataFrame, pairs: DataFrame, row: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """For each ``row`` with links, the sums of ``n`` (``count_sum``) and ``best`` (``n_best``) over its links.

    The most frequent pairs, ``broadcast_pairs`` at most, are sent to every task and weigh nearly all
    links there. Links of the others are joined by a shuffle, in which no pair is frequent.
    """
    pairs = cut_lineage(pairs, "weighed_pairs")
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, room = 2 ** (sizes[0].level + 1) if sizes else 1, broadcast_pairs
    for level, size in sizes:
        room -= size
        if room < 0:
            break
        least = 2**level
    links = aligned.select(row, F.explode(F.concat("linked", "linked_again")).alias("pair"))
    frequent = F.broadcast(pairs.filter(F.col("n") >= least))
    weighed = links.join(frequent, "pair")
    if least > 1:
        weighed = weighed.union(links.join(frequent, "pair", "left_anti").join(pairs.filter(F.col("n") < least), "pair"))
    return weighed.groupBy(row).agg(F.sum("n").alias("count_sum"), F.sum("best").alias("n_best"))
