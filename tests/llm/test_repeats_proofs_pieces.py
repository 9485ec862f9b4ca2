"""Periodic runs, manifest proofs and SentencePiece ids on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerpulse.llm import manifest, periodic_runs, pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, runs string, tree int"


def _runs(words, shortest, repeats):
    """All runs by comparing every word with the one a period later, for every period."""
    out = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(shortest, repeats * period) and not smaller:
                out.append((start, length, period))
            start = max(end, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def _periodic_text(draw):
    words = []
    for _ in range(draw.randint(1, 5)):
        block = [draw.choice(["a", "b", "çe"]) for _ in range(draw.randint(1, 12))]
        words += (block * draw.randint(1, 9))[:draw.randint(1, 80)]
        words += [draw.choice("abcdefgh") for _ in range(draw.randint(0, 6))]
    return draw.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("repeats", [2, 4])
def test_runs_equal_brute_force(spark, repeats):
    draw = random.Random(repeats)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b " * 300, "x y " * 8]
    texts += [_periodic_text(draw) for _ in range(300)]
    rows = [(i if i % 7 else None, t, None, None, 0, "taken", i) for i, t in enumerate(texts)]
    rows += rows[:10]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA), repeats=repeats).collect()
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found)
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words, 6, repeats)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(expected)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_most_repeated_run_comes_first(spark):
    # 'a' 7 times, then 'b c' 7 times: equally often, so the earlier one counts.
    rows = [(1, "a " * 7 + "b c " * 7), (2, "one two"), (3, "b c " * 4 + "a " * 9)]
    got = {r.doc_id: r for r in periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 7, 1, 7000)
    assert got[1].runs_sha256 == sha256(b"0,7,1\n7,14,2\n").hexdigest()
    assert got[1].collapsed_sha256 == sha256(b"a b c").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert tuple(got[3])[1:6] == (2, 8, 9, 1, 9000)


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """Root of a tree, and for each leaf its siblings before and after it, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place // 16 * 16
            path.append((nodes[first:place], nodes[place + 1:first + 16]))
        places = [p // 16 for p in places]
        nodes = [_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 17, "s": 300, "é": 16, "z": 2}
    rows = [(None if i == 5 else i * 3, f"Text {i}" if i % 4 else None, "en" if i % 3 else None, source, i, "taken", i)
            for source, size in sizes.items() for i in range(size)]
    rows += [rows[-1]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    copies = docs.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.prove_rows(copies, "copy", levels).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _digest(field(r[0]), field(r[3]), field(r[2]), field(r[4]), field(text))
    subroots, below = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        subroot, paths = _climb([leaf(r, r[1]) for r in own])
        subroots.append(subroot)
        below.append(list(zip(own, paths)))
    root, above = _climb(subroots)
    expected = []
    for subroot, rest, proved in zip(subroots, above, below):
        for row, path in proved:
            changed = row[0] is not None and row[0] % 2 == 0 and row[1]
            folded = leaf(row, row[1].lower() if changed else row[1])
            for before, after in path + rest:
                folded = _digest(*before, folded, *after)
            siblings = "".join(x for before, after in path + rest for x in before + after)
            expected.append((str(row[0]), leaf(row, row[1]), subroot, root, siblings, folded))
            assert (folded == root) == (not changed)
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)


def test_manifest_of_an_empty_table(spark):
    assert manifest.proof_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_addresses_are_a_bijection_with_subtrees_together():
    for levels in range(1, 6):
        places = [manifest.address(d, np.arange(16 ** d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(manifest.tree_size(levels)))
    # In a tree of four levels each pair of lower levels fills one stretch.
    own, children = manifest.address(2, np.array([7]), 4), manifest.address(3, np.arange(7 * 16, 8 * 16), 4)
    assert list(children) == list(range(own[0] + 1, own[0] + 17))


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_ids_equal_the_library(spark, model):
    draw = random.Random(13)
    parts = [*"  \n\taeinthrs.,<>0x²▁é日🙂​\x00-'", "the", "ing", " a", "    "]
    texts = [None, "", " ", "\n", "a  b   c", "▁", "<s> </s> <0x0A>", " " * 40 + "x" + " " * 17, "e" * 3000, "日本語" * 500]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3000)]
    rows = [(i if i % 9 else None, t, None, None, 0, "taken", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("ids", F.lit(1))
    encoded = pieces.encode_documents(docs, model)
    got = sorted((str(r.doc_id), r.ids, r.text) for r in pieces.decode_documents(encoded, model).collect())
    library = SentencePieceProcessor(model_file=model)
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert got == sorted((str(r[0]), np.array(i, "<u4").tobytes(), library.decode(i)) for r, i in zip(rows, ids))
    assert pieces.encode_documents(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_words_stay_right_when_the_kept_ones_are_dropped(model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_CHARACTERS", 10)
    vocabulary = pieces.PieceVocabulary(model)
    texts = [f"word{i}\nnext line of {i}" for i in range(20)]
    assert [vocabulary.decode(vocabulary.encode([t])[0]) for t in texts] == texts
