"""Alignment of two tokenizations of the same texts, and how often their tokens meet.

Every token covers a range of a text's bytes.  Ranges of both tokenizers, sorted by start,
coalesce into groups: a new group begins where a start reaches the highest end so far.  Within
a group, tokens whose ranges overlap are linked.  Neither vocabulary has a token across a space
that a visible character follows, so words are aligned once per block of texts, each with
the space before it, and texts are put together from them.

A block is about ``_BLOCK`` bytes of text (at least one text).  Blocks are written to the shared
folder; the corpus-wide counts meet each block's distinct links, not those of each document.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.llm.tokens import OTHER_SPACE, encoding, stretches, token_widths, word_ids

_BLOCK = 1 << 21
_TEXTS = ("texts array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "words array<int>>>")
_BLOCK_SCHEMA = f"block long, pairs array<long>, holders array<long>, links array<int>, link_ends array<int>, {_TEXTS}"


@lru_cache(maxsize=4)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece model and the bytes that each of its pieces stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return model, [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]


@lru_cache(maxsize=20)
def _shown(bits: int) -> list[str]:
    """Every id of so many bits as text with each of the four marks that can follow it."""
    return [f"{i}{mark}" for i in range(1 << bits) for mark in ",|;\n"]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _ranges(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` values for each i."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class AlignedWords:
    """Byte ranges, groups and links of stretches of text, each taken with one space before it."""

    def __init__(self, words: pa.Array, whole: list[str], path_a: str, path_b: str):
        ids, ends = word_ids(words, path_a) if len(words) else (np.zeros(0, np.uint32), np.zeros(0, int))
        whole_ids = [encoding(path_a).encode_to_numpy(" " + t, disallowed_special=()) for t in whole]
        a = np.concatenate([ids, *whole_ids]).astype(np.int64)
        self.n_a = np.concatenate([np.diff(ends, prepend=0), [len(i) for i in whole_ids]]).astype(np.int64)

        model, piece_bytes = _pieces(path_b)
        stretches = words.to_pylist() + whole
        pieces = model.encode(stretches, num_threads=1) if stretches else []
        self.n_b = np.fromiter(map(len, pieces), np.int64, len(pieces))
        b = list(chain.from_iterable(pieces))
        # Stretches that the pieces do not spell out again have no tokens.
        self.sound = np.ones(len(pieces), bool)
        if b"".join(map(piece_bytes.__getitem__, b)) != "".join([" " + t for t in stretches]).encode():
            self.sound[:] = [b"".join(map(piece_bytes.__getitem__, p)) == b" " + t.encode()
                             for p, t in zip(pieces, stretches)]
        a = a[np.repeat(self.sound, self.n_a)]
        b = np.array(b, np.int64)[np.repeat(self.sound, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.sound, self.n_b * self.sound
        self._align(a, b, token_widths(path_a)[a], np.array([len(p) for p in piece_bytes])[b])

    def _align(self, a: np.ndarray, b: np.ndarray, a_width: np.ndarray, b_width: np.ndarray) -> None:
        a_end, b_end = np.cumsum(a_width), np.cumsum(b_width)
        a_start, b_start = a_end - a_width, b_end - b_width
        side = np.repeat([0, 1], [len(a), len(b)])
        start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order]) if len(order) else end
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(start[order] >= np.concatenate([[0], reached[:-1]])) - 1

        word = np.concatenate([np.repeat(np.arange(len(self.n_a)), n) for n in (self.n_a, self.n_b)])
        owner = np.zeros(group.max(initial=-1) + 1, np.int64)
        owner[group] = word
        self.n_groups = np.bincount(owner, minlength=len(self.n_a))
        self.texts = self._written(np.concatenate([a, b]), side, group, word)

        low = np.searchsorted(b_end, a_start, "right")
        count = np.searchsorted(b_start, a_end, "left") - low
        self.links = np.repeat(a, count) << 32 | b[_ranges(count, low)]
        self.n_links = np.bincount(word[:len(a)], weights=count, minlength=len(self.n_a)).astype(np.int64)

    def _written(self, ids: np.ndarray, side: np.ndarray, group: np.ndarray, word: np.ndarray) -> list[str]:
        """Each stretch's groups as text: A ids, ``|``, B ids; groups parted by ``;``."""
        order = np.lexsort((side, group))
        side, group, word = side[order], group[order], word[order]
        step = np.where(np.diff(word, append=-1) != 0, 3,
                        np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0) != 0))
        found = "".join(map(_shown(int(ids.max(initial=0)).bit_length()).__getitem__, (ids[order] * 4 + step).tolist())).split("\n")
        texts = np.full(len(self.n_a), "", object)
        texts[self.n_a > 0] = found[:-1]
        return texts.tolist()


def _align_block(block: int, doc_ids: pa.Array, texts: pa.Array, paths: tuple[str, str]) -> pa.RecordBatch:
    """One row: the block's distinct links, how many texts hold each, and each text as a list of words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    spaced = pc.binary_replace_slice(texts, 0, 0, " ")
    whole = filled & pc.match_substring_regex(spaced, OTHER_SPACE).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(pc.if_else(pa.array(whole | ~filled), "", texts), " ")
    sizes = np.diff(split.offsets.to_numpy())
    words = split.flatten().filter(pa.array(np.repeat(filled & ~whole, sizes))).dictionary_encode()
    aligned = AlignedWords(words.dictionary, texts.filter(pa.array(whole)).to_pylist(), *paths)

    owner = np.repeat(np.arange(len(texts)), np.where(filled, sizes, 0))
    sequence = np.empty(len(owner), np.int64)
    sequence[~whole[owner]] = words.indices.to_numpy()
    sequence[whole[owner]] = len(words.dictionary) + np.arange(whole.sum())
    spoilt = np.bincount(owner, weights=~aligned.sound[sequence], minlength=len(texts)) > 0
    owner, sequence = owner[~spoilt[owner]], sequence[~spoilt[owner]]

    pairs, links = np.unique(aligned.links, return_inverse=True)
    link_ends = np.cumsum(aligned.n_links)
    text, word = np.divmod(_distinct(owner * len(aligned.sound) + sequence), max(1, len(aligned.sound)))
    count = aligned.n_links[word]  # of each distinct word of each text
    place = links[_ranges(count, (link_ends - aligned.n_links)[word])]
    met = _distinct(np.repeat(text, count) * len(pairs) + place) % max(1, len(pairs))

    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    listed = [aligned.texts[i] for i in sequence.tolist()]
    groups = [";".join(listed[i:j]) for i, j in pairwise([0, *ends.tolist()])]
    sums = [np.bincount(owner, weights=v[sequence], minlength=len(texts)).astype(np.int64)
            for v in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    columns = [doc_ids, *map(pa.array, sums), pa.array(groups, pa.string()),
               pa.ListArray.from_arrays(offsets, pa.array(sequence, pa.int32()))]
    rows = pa.StructArray.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "words"])
    lists = [pa.array(pairs), pa.array(np.bincount(met, minlength=len(pairs))), pa.array(links, pa.int32()),
             pa.array(link_ends, pa.int32()), rows]
    return pa.record_batch([pa.array([block]), *[pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                                                 for v in lists]],
                           ["block", "pairs", "holders", "links", "link_ends", "texts"])


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Blocks of aligned texts of ``docs(doc_id, text)``; ``texts`` has one entry per row.

    ``path_a`` is a byte-level vocabulary that reads a space and the text, ``path_b`` a piece model that
    reads the text and adds the space.  ``groups`` lists each group's ids, as in ``1,2|7;5|8,9``.  A text
    that is null or empty, or that the tokens don't spell out exactly, has no tokens.
    """
    def blocks(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in stretches(batch.column(1), _BLOCK):
                yield _align_block(block, *(c.slice(i, j - i) for c in batch.columns), (path_a, path_b))
                block += 1
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(blocks, _BLOCK_SCHEMA)


def write_blocks(aligned: DataFrame, path: str) -> None:
    """Write blocks in row groups of about 16 MB, so that writing and reading hold few of them in memory.

    A row is a whole block of texts.  Its size is checked after every row; by default that begins at 100 rows.
    """
    (aligned.write.option("compression", "zstd").option("parquet.block.size", 1 << 24)
     .option("parquet.page.size.row.check.min", 1).parquet(path))


def count_links(aligned: DataFrame) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)`` per text of written blocks.

    A link's count is the number of texts of all blocks in which its two ids are linked.  ``count_sum`` adds it
    up over a text's links; ``n_best`` counts the links that no other link of the same A id outdoes.
    """
    held = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "link")).select(
        "block", "place", F.col("link.pairs").alias("pair"), F.col("link.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    judged = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("best"))
    looked_up = (held.join(judged, "pair").groupBy("block")
                 .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found")))

    def totals(batches):
        for batch in batches:
            for links, ends, texts, found in zip(*(batch.column(c) for c in ("links", "link_ends", "texts", "found"))):
                texts, found = texts.values, found.values
                values = [np.zeros(0, np.int64)] * 2 if found is None else [
                    found.field(c).cast(pa.int64()).to_numpy() for c in ("best", "count")]
                words = texts.field("words")
                owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
                sums = []
                for value in values:  # from links to words to texts
                    reached = np.concatenate([[0], np.cumsum(value[links.values.to_numpy()])])
                    word = np.diff(reached[ends.values.to_numpy()], prepend=0)[words.flatten().to_numpy()]
                    owned = np.zeros(len(texts), np.int64)
                    np.add.at(owned, owner, word)
                    sums.append(pa.array(owned))
                kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
                yield pa.record_batch([*map(texts.field, kept), *sums], [*kept, "n_best", "count_sum"])

    return (aligned.select("block", "links", "link_ends", "texts").join(looked_up, "block", "left")
            .mapInArrow(totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                "n_best long, count_sum long"))
