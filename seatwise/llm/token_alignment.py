"""Which tokens of one tokenizer cover which tokens of another, over a whole corpus.

Both tokenizers cut a text's bytes into consecutive intervals. All intervals are sorted by
where they start; a group ends where the next start reaches the furthest end so far, and
inside a group every place where a token starts begins a new overlap of one token of each.

Both tokenizers end a token before a single space between two words. So a text is a
sequence of words that are aligned on their own, once for each block of texts. How many
documents link two tokens is counted over the corpus and handed back to the blocks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import count
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.blocks import block_numbers, looked_up, one_list
from seatwise.llm.storage import read_table, stored, text_or_empty

BLOCK_CHARS = 4_000_000
BLOCKS_PER_FILE = 4      # Spark reads the rows of a file together
WORDS_TOGETHER = 500     # words tokenised in one call
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r"\s\s|^\s|\s\Z")
BLOCK = ("block long, doc_ids array<long>, sizes array<long>, words binary, tokens binary, places binary, "
         "pairs array<long>, n_docs array<long>")
# how byte-level tokenizers cut a text before they merge bytes
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BITS = 17             # of a token id; what follows it is written above: see shown_tokens


def printable_bytes() -> dict[str, int]:
    """Byte of every character in a byte-level vocabulary: visible Latin-1 characters stand
    for themselves, the other bytes for the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of their tokens.

    ``a`` reads a text with a space before it, which ``b`` adds by itself. A's merges must
    be numbered in the order in which they apply, as ranks are; names of its special
    tokens inside texts are text."""

    def __init__(self, a: str, b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        with open(a, encoding="utf-8") as f:
            model = json.load(f)
        byte, vocab = printable_bytes(), model["model"]["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{a}: ids are not in the order of the merges")
        special = {t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in name): i for name, i in vocab.items() if i not in special}
        self.a, self.b = Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=b)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for name, i in ranks.items():
            self.a_bytes[i] = name
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Runs of words with the ids of both tokenizers, where both give back the words' bytes."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        odd = set(words).difference(plain)
        runs = [plain[k:k + WORDS_TOGETHER] for k in range(0, len(plain), WORDS_TOGETHER)] + [[w] for w in odd if w]
        runs.reverse()
        while runs:
            run = runs.pop()
            text = " ".join(run)
            want, a, b = b" " + text.encode(), self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
            if b"".join(map(self.a_bytes.__getitem__, a)) == want == b"".join(map(self.b_bytes.__getitem__, b)):
                yield run, np.array(a, np.int64), np.array(b, np.int64)
            elif len(run) > 1:
                runs += [[w] for w in run]


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    """The tokenizers, kept by a worker from task to task."""
    return TokenizerPair(a, b)


def beyond(x: np.ndarray) -> np.ndarray:
    """Where the next value is another one."""
    return np.append(x[1:] != x[:-1], True)[:len(x)]


def distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[beyond(x)]


class AlignedWords:
    """Tokens, groups and links of words, each read with a space before it.

    ``known`` maps a word to its number; words that the tokenizers don't give back are
    missing. ``tokens`` has all words' ids as in :func:`shown_tokens`. The links of word w
    are ``a`` and ``b`` from ``first[w]`` to ``first[w + 1]``."""

    def __init__(self, pair: TokenizerPair, words: list[str]):
        runs = list(pair.encode(words)) or [([], np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.known = {w: k for k, w in enumerate(w for run, _, _ in runs for w in run)}
        ids = [np.concatenate([run[side] for run in runs]) for side in (1, 2)]
        sizes = [pair.a_sizes[ids[0]], pair.b_sizes[ids[1]]]
        ends = [np.cumsum(s) for s in sizes]
        start = np.concatenate([e - s for e, s in zip(ends, sizes)])
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((side, start))
        start, side, end, token = start[order], side[order], np.concatenate(ends)[order], np.concatenate(ids)[order]
        fresh = np.ones(len(start), bool)
        fresh[1:] = start[1:] >= np.maximum.accumulate(end)[:-1]
        group = np.cumsum(fresh)
        word_start = np.cumsum([0] + [len(w.encode()) + 1 for w in self.known])
        word = np.searchsorted(word_start, start, "right") - 1
        # inside a group: where a token starts, the latest token of each side overlap
        last = beyond(start)
        self.a = ids[0][np.cumsum(side == 0)[last] - 1]
        self.b = ids[1][np.cumsum(side == 1)[last] - 1]
        self.first = np.searchsorted(word[last], np.arange(len(self.known) + 1))
        order = np.lexsort((side, group))
        after = beyond(side[order]).astype(np.int64)
        after[beyond(group[order])] = 2
        after[beyond(word[order])] = 3
        self.tokens = after << ID_BITS | token[order]


@lru_cache(maxsize=1)
def shown_tokens() -> list[str]:
    """Every id as text with what follows it: a comma inside a side, | after the side of A,
    ; after a group, and a line end after a word's last group."""
    return [f"{i}{end}" for end in ",|;\n" for i in range(1 << ID_BITS)]


class TextBlock:
    """Documents as numbers of the block's distinct words, taken in one by one."""

    def __init__(self):
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.words: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str) -> None:
        words = BETWEEN_WORDS.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        self.doc_ids.append(doc_id)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words if text else []), np.int32))
        self.size += len(text) + 1

    def aligned(self, pair: TokenizerPair, number: int) -> pa.RecordBatch:
        """The block as one row of BLOCK.

        Documents are ``sizes`` words each, by their numbers in ``words``. ``tokens`` are
        those of :class:`AlignedWords`; the words' links are ``places`` in the list
        ``pairs``, which ``n_docs`` of the documents have."""
        aligned = AlignedWords(pair, list(self.numbers))
        renumbered = np.array([aligned.known.get(w, -1) for w in self.numbers], np.int64)
        split = [renumbered[w] for w in self.words]
        split = [w if len(w) and w.min() >= 0 else w[:0] for w in split]
        sizes, words = np.array(list(map(len, split)), np.int64), np.concatenate(split)
        pairs, place = np.unique(aligned.a << 32 | aligned.b, return_inverse=True)
        links = np.diff(aligned.first)
        # each document's distinct words, then their distinct links
        seen = distinct(np.repeat(np.arange(len(split)), sizes) * (len(links) + 1) + words)
        doc, word = seen // (len(links) + 1), seen % (len(links) + 1)
        doc, at = np.repeat(doc, links[word]), ranges(aligned.first[word], links[word])
        in_doc = distinct(doc * (len(pairs) + 1) + place[at])
        n_docs = np.bincount(in_doc % (len(pairs) + 1), minlength=len(pairs))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), one_list(pa.array(self.doc_ids, pa.int64())), one_list(sizes),
             *(pa.array([packed(x)]) for x in (words, aligned.tokens, place)), one_list(pairs), one_list(n_docs)],
            [c.split()[0] for c in BLOCK.split(", ")])


def packed(x: np.ndarray) -> bytes:
    """Numbers below 2 ** 31, compressed. Equal bytes of all numbers stand together, as the
    high ones differ little."""
    return zlib.compress(x.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(-1)


def ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (n[0] of them), then those of first[1], and so on."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Every document's tokens of two tokenizers, aligned by the bytes they cover.

    ``byte_level`` is the file of a byte-level tokenizer (A), which reads a space and the
    text; ``pieces`` that of a sentencepiece model (B), which adds the space. Returns
    doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping tokens of A and B), n_best
    (links found in as many documents as any of their A token), count_sum (documents of
    the link, summed over links) and groups: the ids of A and B in each smallest part
    where both end, as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that a tokenizer doesn't give back byte by byte, have
    zeros and no groups. Repeated rows and NULL ids count like any others.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, numbers, block = tokenizer_pair(byte_level, pieces), block_numbers(), TextBlock()
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                block.add(doc_id, text.as_py())
                if block.size > BLOCK_CHARS:
                    yield block.aligned(pair, next(numbers))
                    block = TextBlock()
        if block.size:
            yield block.aligned(pair, next(numbers))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    blocks = stored(rows.mapInArrow(read, BLOCK), "token-blocks", compression="zstd", maxRecordsPerFile=BLOCKS_PER_FILE)
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n")))
    same_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per token of B
    best = (F.col("n") == F.max("n").over(same_a)).cast("long")
    counts = counts.select("pair", F.shiftleft("n", 1).bitwiseOR(best).alias("value"))

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                yield document_counts({c: b.column(c)[row] for c in b.schema.names})

    return (looked_up(blocks.drop("n_docs"), "pairs", counts, "pair").drop("block", "pairs")
            .mapInArrow(result, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups string"))


def document_counts(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """One row per document of a block whose pairs have been looked up: twice the number of
    documents, and 1 more for the best pairs of a token."""
    sizes = block["sizes"].values.to_numpy()
    words, tokens, places = (unpacked(block[c].as_py()) for c in ("words", "tokens", "places"))
    value = np.zeros(places.max(initial=-1) + 1, np.int64)
    if len(places):
        found = block["found"].values
        value[found.field("at").to_numpy()] = found.field("value").to_numpy()
    upto = lambda x: np.concatenate(([0], np.cumsum(x)))
    after = tokens >> ID_BITS
    word_ends = np.concatenate(([0], np.flatnonzero(after == 3) + 1))
    groups = upto(after >= 2)
    is_b = upto(after == 1)[:-1] > groups[:-1]
    per_word = lambda x, ends: np.diff(upto(x)[ends])
    n_b, n_groups, n = per_word(is_b, word_ends), np.diff(groups[word_ends]), np.diff(word_ends)
    links = upto(n - n_groups)  # a group of a and b tokens has a + b - 1 overlaps
    best, total = (per_word(x[places], links) for x in (value & 1, value >> 1))
    ends = upto(sizes)
    sums = [per_word(x[words], ends) for x in (n - n_b, n_b, n_groups, n - n_groups, best, total)]
    shown = "".join(map(shown_tokens().__getitem__, tokens.tolist())).split("\n")
    texts = [";".join(map(shown.__getitem__, words[a:b].tolist())) for a, b in zip(ends, ends[1:])]
    return pa.RecordBatch.from_arrays(
        [block["doc_ids"].values, *map(pa.array, sums), pa.array(texts, pa.string())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def run_align_tokenizers(spark: SparkSession, path: str) -> DataFrame:
    """Alignment figures and a digest of the groups for the whole ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    out = align_tokenizers(read_table(spark, path, "documents").select("doc_id", "text"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                      digest.alias("groups_sha256"))
