"""Exact copies, collocations and token alignment against plain versions on small rows.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netdelta.llm import alignment, collocations, copies
from netdelta.llm.tokens import tokenizer_path
from netdelta.session import new_work_dir

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


# ------------------------------------------------------------------ exact copies

COPIES = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "a"), (None, "z"), (None, "z"), (5, "b"), (6, "bb"),
          (7, "cc"), (8, "bb"), (9, "dd "), (10, "dd"), *[(i, "often") for i in range(20, 60)]]


def _plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        found += [(i, keep, len(ids), n == first) for n, i in enumerate(ids)]
    return sorted(found, key=str)


@pytest.mark.parametrize("digest", [copies.sha256, F.length], ids=["sha256", "clashing digests"])
@pytest.mark.parametrize("hot_share", [copies.HOT_SHARE, 2], ids=["all hot", "one hot"])
def test_equal_texts_form_groups(spark, monkeypatch, digest, hot_share):
    monkeypatch.setattr(copies, "HOT_SHARE", hot_share)
    docs = spark.createDataFrame([(*r, "x", "y") for r in COPIES], "doc_id long, text string, digest string, keep_id string")
    found = copies.find_copies(docs, digest).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == _plain_groups(COPIES)
    assert copies.find_copies(docs.limit(0), digest).count() == 0


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(*r, {"a": 1}) for r in COPIES], "doc_id long, text string, row map<string, int>")
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    keep = {(keep, text or "") for text in {t or "" for _, t in COPIES}
            for keep in [max((i for i, t in COPIES if (t or "") == text and i is not None), default=None)]}
    assert sorted([(r.doc_id, r.text or "") for r in left.collect()], key=str) == sorted(keep, key=str)


# ------------------------------------------------------------------ collocations

def _plain_collocations(rows, least, longest, covered, most):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in phrases.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(100 * b >= covered * a and inside(q) for q, b in phrases.items()):
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, longest, covered, most", [(10, 3, 50, 2000), (4, 4, 80, 30), (3, 2, 50, 5)])
def test_collocations_match_a_full_count(spark, least, longest, covered, most):
    rng = random.Random(5)
    words = ["the", "of", "New", "york", "city", "é", "x y", "a|b", "ÀB", "run"]
    marks = [" ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", " ! "]
    rows = [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("new york city " * 30, "en"), ("only once", "nl"), rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(3)
    found = collocations.collocations(docs, least, longest, covered, most)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, least, longest, covered, most)
    assert collocations.collocations(docs.limit(0), least).count() == 0


def test_phrases_that_the_sample_misses_are_found(spark):
    docs = spark.createDataFrame([("deep blue sea", "en")] * 12 + [("blue sea deep", "en")] * 9, "text string, lang string")
    found = {r.phrase: r.n for r in collocations.frequent_phrases(docs, least=10, longest=3, sample=0.0).collect()}
    assert found == {"": 63, "deep": 21, "blue": 21, "sea": 21, "deep blue": 12, "blue sea": 21, "deep blue sea": 12}


# ------------------------------------------------------------------ alignment

def _ends(parts):
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part))
    return list(zip(ends, ends[1:]))


def _plain_alignment(texts):
    byte_level, pieces = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL)), sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECES))
    byte_level.encode_special_tokens = True
    docs = []
    for text in texts:
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        names = [pieces.id_to_piece(i) for i in b]
        spelt = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or b"".join(spelt) != (" " + text).encode():
            docs.append((0, 0, [], []))
            continue
        known = alignment.encoding(tokenizer_path(BYTE_LEVEL))
        a_at, b_at = _ends([known.decode_single_token_bytes(i) for i in a]), _ends(spelt)
        groups, low = [], 0
        for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, at) if low <= s < end)
                                   for ids, at in ((a, a_at), (b, b_at))))
            low = end
        links = [(i, j) for i, (s, e) in zip(a, a_at) for j, (t, f) in zip(b, b_at) if s < f and t < e]
        docs.append((len(a), len(b), groups, links))
    counts, best = Counter(link for d in docs for link in set(d[3])), Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(a, b, len(groups), len(links), ";".join(groups), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links)) for a, b, groups, links in docs]


def test_alignment_matches_a_plain_one(spark):
    rng = random.Random(3)
    parts = ["the", "house", " ", "  ", "\n", "é", "日本語", "x1", "<|endoftext|>", "<s>", "▁", "'s", "don't", "\t", "Ünder",
             "ſ", "👍🏽", " ", "　", ".", "!!", "ing", "thth", "a b", "<0x41>", "\x00", "12345", " the", " of"]
    texts = [None, "", " ", "  ", "a", "a b", "the house of", "the house of", "word " * 3000,
             *["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(300)],
             *[" ".join(rng.choice(parts[:2] + ["thth", "Über."]) for _ in range(30)) for _ in range(30)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    blocks = new_work_dir(spark, "aligned")
    alignment.align(docs.repartition(4), *map(tokenizer_path, (BYTE_LEVEL, PIECES))).write.parquet(blocks)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.count_links(spark.read.parquet(blocks)).collect()}
    assert [found[i] for i in range(len(texts))] == _plain_alignment(texts)


def test_alignment_of_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    blocks = alignment.align(docs, *map(tokenizer_path, (BYTE_LEVEL, PIECES))).checkpoint()
    assert alignment.count_links(blocks).count() == 0


def test_few_blocks_share_a_row_group(spark, work_dir):
    """Blocks are large rows: a file of many must not be held in memory as one group."""
    block = spark.range(40).coalesce(1).selectExpr(
        "id as block", "transform(sequence(1, 250000), i -> xxhash64(i, id)) as pairs")  # 2 MB that do not compress
    alignment.write_blocks(block, work_dir)
    files = spark.read.parquet(work_dir).inputFiles()
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert sum(g.num_rows for g in groups) == 40
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 16
