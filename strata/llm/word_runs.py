"""Stretches of text that repeat the same words over and over, found with a suffix automaton.

The suffixes of a text's first words lie on one path of the automaton's link tree, from the state of those words to the root.
Each word that is appended walks that path and marks it as having ended last at this word.  The walk meets pieces that were marked together
before, each with the place where its strings ended last.  If that was d words ago and one of these strings has d words, then the
same d words stand twice in a row.  Such pairs at successive words with the same d make up a run.  The paths are kept as splay trees, so that all
walks together take time in line with the text, up to a logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
_FOUND = StructType([StructField("words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """``(links, lengths, ends)``: each state's link and longest string, and the state of the first 1, 2, ... words.

    State 1 is the root; 0 stands for none.
    """
    follow, links, lengths, ends = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        new, state = len(links), last
        follow.append({})
        lengths.append(lengths[last] + 1)
        links.append(1)
        while state and word not in follow[state]:
            follow[state][word] = new
            state = links[state]
        if state:
            other = follow[state][word]
            if lengths[other] != lengths[state] + 1:  # only its shorter strings end here as well
                copy = len(links)
                follow.append(follow[other].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[other])
                links[other] = copy
                while state and follow[state].get(word) == other:
                    follow[state][word] = copy
                    state = links[state]
                other = copy
            links[new] = other
        ends.append(new)
        last = new
    return links, lengths, ends


class LastEnds:
    """The link tree cut into paths whose strings ended last at the same word; each path is a splay tree by depth."""

    def __init__(self, links: list[int], lengths: list[int]):
        self.lengths, self.above = lengths, links[:]  # of a tree's top node: the state that its path hangs from
        self.shallow, self.deep = [0] * len(links), [0] * len(links)
        self.ended = [-1] * len(links)  # of a tree's top node

    def _rotate(self, x: int) -> None:
        above, shallow, deep = self.above, self.shallow, self.deep
        p = above[x]
        g = above[p]
        if shallow[g] == p:
            shallow[g] = x
        elif deep[g] == p:
            deep[g] = x
        if shallow[p] == x:
            shallow[p], child, deep[x] = deep[x], deep[x], p
        else:
            deep[p], child, shallow[x] = shallow[x], shallow[x], p
        if child:
            above[child] = p
        above[p], above[x] = x, g
        shallow[0] = deep[0] = 0
        self.ended[x] = self.ended[p]

    def _to_top(self, x: int) -> None:
        above, shallow, deep = self.above, self.shallow, self.deep
        while (p := above[x]) and (shallow[p] == x or deep[p] == x):
            if (g := above[p]) and (shallow[g] == p or deep[g] == p):
                self._rotate(p if (shallow[p] == x) == (shallow[g] == p) else x)
            self._rotate(x)

    def append(self, state: int, word: int) -> Iterator[int]:
        """Mark the path from ``state`` to the root as ended at ``word``; yield each d for which the last d words also stand before them."""
        lengths, ended, deep = self.lengths, self.ended, self.deep
        x, below, distance, longest = state, 0, 0, 0
        while x:
            self._to_top(x)
            if lengths[x] < distance <= longest:
                yield distance
            distance, longest = word - ended[x] if ended[x] >= 0 else 0, lengths[x]
            if deep[x]:
                ended[deep[x]] = ended[x]
            deep[x] = below
            below, x = x, self.above[x]
        if 0 < distance <= longest:
            yield distance
        self._to_top(state)
        ended[state] = word


def find_runs(words: list, least_words: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs with at least ``least_words`` words and ``exponent`` periods, by start and period."""
    links, lengths, ends = suffix_automaton(words)
    paths, open_runs, out = LastEnds(links, lengths), {}, []

    def close(period: int, first: int, last: int) -> None:
        if last - first + 2 * period >= max(least_words, exponent * period):
            out.append((first - 2 * period + 1, last - first + 2 * period, period))

    for i, state in enumerate(ends):
        for period in paths.append(state, i):
            first, last = open_runs.get(period, (i, i - 1))
            if last != i - 1:
                close(period, first, last)
                first = i
            open_runs[period] = first, i
    for period, (first, last) in open_runs.items():
        close(period, first, last)
    return sorted(out)


def possible_stretches(codes: np.ndarray, least_words: int, exponent: int) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold all runs.

    Each three words in a row of a run stand again in it, one period away, and a run has ``exponent`` periods.
    """
    if len(codes) < least_words:
        return
    codes = codes.view(np.uint64)
    triples = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(triples, kind="stable")
    gap = np.where(triples[order[1:]] == triples[order[:-1]], np.diff(order), len(codes))
    near = np.full(len(triples), len(codes))
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    room = np.full(len(triples), len(codes))
    for _ in range(3):  # shorter stretches leave room for shorter periods only
        edges = np.flatnonzero(np.diff(np.concatenate(([False], near * exponent <= room, [False])).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        room[:] = 0
        if not len(begins):
            return
        sizes = ends - begins
        room[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(sizes + 2, sizes)
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        if end + 2 - begin >= least_words:
            yield begin, end + 2


def text_runs(least_words: int, exponent: int):
    """A column function: text to its number of words, its runs, and its words without the repeats."""

    @F.arrow_udf(_FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for text in column.cast(pa.large_binary()):
                words = (text.as_py() or b"").split()  # at ASCII white space
                codes = np.fromiter(map(hash, words), np.int64, len(words))
                runs = sorted((begin + start, length, period) for begin, end in possible_stretches(codes, least_words, exponent)
                              for start, length, period in find_runs(words[begin:end], least_words, exponent))
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    kept = [words[i] for i in np.flatnonzero(kept)]
                out.append((len(words), [dict(zip(_RUN.names, r, strict=True)) for r in runs], b" ".join(kept if runs else words).decode()))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True) if out else ([], [], []), (pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in _RUN.names])), pa.string()),
                strict=True)], names=_FOUND.names)

    return found


def mark_runs(docs: DataFrame, text: str = "text", result: str = "repetition", least_words: int = 6, exponent: int = 4) -> DataFrame:
    """``docs`` with a struct column ``result``: ``words`` (their number), ``runs`` and ``collapsed``.

    A run is a stretch in which each word equals the one ``period`` words before, of at least ``least_words`` words and ``exponent`` periods,
    that can't be made longer; ``period`` is the smallest one.  ``runs`` is an array of ``(start, length, period)`` in words from 0, sorted.
    ``collapsed`` has the text's words joined by single spaces, of each run only the first period.  Words are separated by ASCII white space and compared
    exactly.  Null and empty texts have no words and no runs.  All rows stay; a column that is already named ``result`` is replaced.
    """
    if least_words < 6 or exponent < 3:
        raise ValueError("runs have at least 6 words and 3 periods")
    return docs.withColumn(result, text_runs(least_words, exponent)(F.col(f"`{text}`")))


def run_digest(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the text without repeats."""
    found = mark_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    longest = F.reduce("runs", F.lit(None).cast(_RUN), lambda best, r: F.when(best.isNull() | (r["length"] > best["length"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
