"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

A text's first ``i`` characters end in one token, and what stands before it is again a prefix.  So the counts follow from
shorter ones: the last token is the only one that its left neighbour, the last token of the shorter prefix, leaves alone
when both are merged from single bytes.  Prefix counts are computed once for each different piece (word, number or run of marks)
and added up along the text.  With them a text is cut to a number of tokens, or its parts are priced, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from strata.sources.tables import read_table

#: How the vocabularies split texts before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s{2,}(?=\S)")
#: Pieces whose first two characters would be split by themselves.
SHORT_FORMS = (b"'re", b"'ve", b"'ll")
#: A space between two words: what stands before it has no influence on what follows.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: Characters of different words remembered by a worker before it starts afresh.
REMEMBERED = 8_000_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounts(dict):
    """Numbers of the words met so far, spaces being between words; a new word gets its prefix counts on first sight.

    ``counts[starts[n]:starts[n + 1]]`` holds the tokens of the first 1, 2, ... characters of word n and the space before it.
    The first word of a text has no space before it; it is looked up with one.
    """

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if (model["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space"), spec.get("normalizer"),
                bool(model.get("ignore_merges"))) != ("BPE", "ByteLevel", True, False, None, False):
            raise ValueError("only byte-level BPE vocabularies without normalisation are supported")
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Tokens are numbered by the rank of their merge; single bytes come before all merges.
        self.ids = {bytes([b]): b - 256 for b in range(256)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            a, b = plain(a), plain(b)
            pair = self.ids[a], self.ids[b]
            if a + b not in self.ids:
                self.ids[a + b] = rank
                self.parts[rank] = pair
            self.merged[pair] = rank
        self.apart = lru_cache(1 << 20)(self._apart)
        for token, rank in [*self.ids.items()]:
            if rank >= 0 and not self._apart(*self.parts[rank], rank):
                del self.ids[token]  # its own bytes are merged in another way
        # Tokens from their last byte to their first: branch[node << 8 | byte] is the next node, tokens[node] the token that is complete there.
        self.branch: dict[int, int] = {}
        self.tokens = [None]
        for token, rank in self.ids.items():
            node = 0
            for byte in reversed(token):
                node = self.branch.setdefault(node << 8 | byte, len(self.tokens))
                if node == len(self.tokens):
                    self.tokens.append(None)
            self.tokens[node] = rank
        self.of_piece = lru_cache(1 << 17)(self._of_piece)
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.starts, self.counts = array("q", [0]), array("i")

    def _apart(self, left: int, right: int, own: int = NEVER) -> bool:
        """Whether no merge joins bytes of two neighbouring tokens before merge ``own``.

        The merges of both are undone from the last to the first, so every pair of parts that ever touched is looked at.
        """
        left_until = right_until = own
        while True:
            rank = self.merged.get((left, right), NEVER)
            if rank < left_until and (rank <= right_until and rank != own):
                return False
            if left > right and left >= 0:
                left_until, left = left, self.parts[left][1]
            elif right >= 0:
                right_until, right = right, self.parts[right][0]
            else:
                return True

    def _of_piece(self, piece: bytes) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece."""
        branch, tokens, apart = self.branch, self.tokens, self.apart
        counts, last = [0], [None]
        for end in range(len(piece)):
            node, begin = 0, end
            while True:  # exactly one token fits
                node = branch[node << 8 | piece[begin]]
                token = tokens[node]
                if token is not None and (not begin or apart(last[begin], token)):
                    break
                begin -= 1
            counts.append(counts[begin] + 1)
            last.append(token)
        if piece in SHORT_FORMS:
            counts[2] = 2
        if piece.isascii():
            return counts[1:]
        return [c for c, after in zip(counts[1:], [*piece[1:], 0], strict=True) if after & 0xC0 != 0x80]

    def __missing__(self, word: str) -> int:
        text = word[1:] if word[0] == " " else " " + word
        counts, before = [], 0
        for piece in PIECE.findall(text):
            counts += [before + c for c in self.of_piece(piece.encode())]
            before = counts[-1]
        for m in SPACES.finditer(text):  # white space at the end of a prefix is one piece, before a word it isn't
            counts[m.end() - 1] = (counts[m.start() - 1] if m.start() else 0) + self.of_piece(m[0].encode())[-1]
        self.counts.extend(counts)
        self.starts.append(len(self.counts))
        self[word] = number = len(self)
        return number

    def plain(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(values, bounds)``: tokens of the first 1, 2, ... characters of each text, added tokens being ordinary text."""
        if len(self.counts) > REMEMBERED:
            self.forget()
        words, heads = [], [0]
        for part in parts:
            first, *rest = GAP.split(part)
            words.append(" " + first)
            words += rest
            heads.append(len(words))
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        starts, counts = np.frombuffer(self.starts, np.int64), np.frombuffer(self.counts, np.int32)
        first, size = starts[numbers], np.diff(starts)[numbers]
        ends = np.concatenate(([0], np.cumsum(size)))
        total = np.concatenate(([0], np.cumsum(np.where(size > 0, counts[np.maximum(first + size - 1, 0)], 0)))) if len(counts) else np.zeros(len(ends), np.int64)
        heads = np.array(heads)
        before = total[:-1] - np.repeat(total[heads[:-1]], np.diff(heads))
        return counts[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)] + np.repeat(before, size).astype(np.int32), ends[heads]

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of the first 0, 1, 2, ... characters of each text."""
        cuts = [[(m.start(), m.end()) for m in self.added.finditer(t)] if self.added else [] for t in texts]
        # An added token is ordinary text as long as its last character is missing.
        parts = [t[a:b] for t, c in zip(texts, cuts, strict=True)
                 for a, b in zip([0, *(end for _, end in c)], [*(end - 1 for _, end in c), len(t)], strict=True)]
        values, bounds = self.plain(parts)
        found = (np.concatenate(([0], values[a:b])) for a, b in zip(bounds, bounds[1:], strict=False))
        out = []
        for cut in cuts:
            whole, at = [next(found)], 0
            for begin, end in cut:
                before = whole[-1][begin - at] + 1
                whole += [next(found) + before]
                at = end
            out.append(np.concatenate(whole))
        return out


_loaded: dict[str, PrefixCounts] = {}


def prefix_tokens(specification: str, chunk: int = 1 << 20):
    """A column function: text to the array of its prefix counts. ``specification`` is the content of a vocabulary file."""
    shared = SparkSession.active().sparkContext.broadcast(specification)  # of fixed size, a few MB

    @F.arrow_udf(ArrayType(IntegerType()))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        content = shared.value
        if content not in _loaded:
            _loaded.clear()
            _loaded[content] = PrefixCounts(content)
        for column in batches:
            parts, texts, size = [], [], 0
            for i, text in enumerate(column):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= chunk or i == len(column) - 1:
                    values = _loaded[content].of_texts(texts)
                    bounds = np.cumsum([0, *map(len, values)])
                    parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(values), pa.int32())))
                    texts, size = [], 0
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return counted


def count_prefixes(docs: DataFrame, vocabulary: str, text: str = "text", prefixes: str = "prefix_tokens") -> DataFrame:
    """``docs`` with an array column: its element i, from 0, is the number of tokens of the first i characters of ``text``.

    ``vocabulary`` is the path of a ``.json`` file that the driver can read.  Counts are those of encoding each prefix by itself,
    without tokens added at its begin or end; strings of added tokens within a text count as one.  Null counts as empty and gives ``[0]``.
    All rows stay; a column that is already named ``prefixes`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        counted = prefix_tokens(file.read())
    return docs.withColumn(prefixes, counted(F.col(f"`{text}`")))


def tokens_of(prefixes: Column, characters: Column | int) -> Column:
    """Tokens of a text's first ``characters``; those beyond its end don't count."""
    characters = characters if isinstance(characters, Column) else F.lit(characters)
    return F.get(prefixes, F.least(characters, F.size(prefixes) - 1))


def characters_within(prefixes: Column, budget: Column | int) -> Column:
    """Length in characters of the longest prefix with at most ``budget`` tokens.

    One more character can merge several tokens into one, so a longer prefix may have fewer tokens.
    """
    return F.array_max(F.transform(prefixes, lambda tokens, i: F.when(tokens <= budget, i)))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = count_prefixes(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    tokens = F.element_at("prefix_tokens", -1).cast("long")
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), tokens.alias("n_tokens"),
                       (tokens > limit).alias("over_limit"))
