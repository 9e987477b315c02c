"""Text operators against libraries, brute force and small rows made up for these tests."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from padron.llm import bpe, language, language_model, near_duplicates, packing, quality, repeated_passages, toxicity

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, node int, sequence_id int"


def _texts():
    rng = random.Random(4)
    words = ["the", "Straße", "naïve", "it's", "123", "x,y", "日本", "tion", "er", "and"] + [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 5, 49, 50, 120, 400, 3000)]
    edited = [t.replace("w7 ", "w8 ") for t in base]
    shared = base[5].split()[20:90]
    return [*base, None, "", " \n\t ", base[6], base[6].upper(), *edited, "a  b \n\n c", "<|endoftext|> x",
            " ".join(["new", *shared, "other"]), " ".join(shared[:60] * 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_library(docs, none):
    library = Tokenizer.from_file(WORD)
    for row in bpe.encode_and_decode(docs, WORD).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(none, WORD).count() == 0


def test_pieces_and_places_are_whole(docs, none):
    library, capacity = Tokenizer.from_file(BYTE), 256
    rows = packing.pack(packing.token_pieces(docs, BYTE, capacity), capacity).collect()
    for i, text in enumerate(_texts()):
        own = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(n for _, n in own) == len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(n == capacity for _, n in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert packing.pack(packing.token_pieces(none, BYTE)).count() == 0


def test_ids_of_pieces_equal_the_library(spark):
    library, capacity = Tokenizer.from_file(BYTE), 2048
    texts = [*_texts(), " " * 2_000_000 + "a", "x" + "\n" * 2_000_000, "\t" * 2_000_000 + " b<|endoftext|>",
             "a" + " " * 30_000 + "<|endoftext|>" + "\u3000" * 20_000 + "c  d", " " * 10_000 + "\n" + "é"]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), BYTE).collect()
    found = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % capacity or capacity
        for start, end in zip([0, *range(first, len(ids), capacity)], range(first, len(ids) + 1, capacity)):
            assert found.pop((i, start)) == (end - start, zlib.crc32(ids[start:end].tobytes()))
    assert not found


def test_near_duplicates_equal_brute_force(docs, none):
    sets = []
    for text in _texts():
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [
        (i, len(s), root[i]) for i, s in enumerate(sets)]
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in (0, 5, 40, 80, 80)]
    expected = [[len(np.intersect1d(a, b)) if i != j else None for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = near_duplicates.shared_counts(sets)
    assert all(e is None or e == found[i, j] for i, row in enumerate(expected) for j, e in enumerate(row))


def _without_repeats(texts):
    """Every word that a 50-word window of an earlier text covers removed, by brute force."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return expected


def _passages_removed(docs):
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows}


def test_repeated_passages_equal_brute_force(docs, none):
    assert _passages_removed(docs) == _without_repeats(_texts())
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_repeated_passages_in_texts_that_repeat_themselves(spark):
    loops = [" ".join([f"q{i}", f"r{i}"] * 70) for i in range(12)]
    texts = [*loops, *(f"before {x} between {' '.join(f'n{k}' for k in range(60))} {x} after" for x in loops)]
    assert _passages_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) \
        == _without_repeats(texts)


def test_language_model_baseline_is_exact(docs, none):
    tokens = [(t or "").encode().lower().split() + [b""] for t in _texts()]
    known = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    size = known.total() + 0.1 * (len(known) + 1)
    for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((known[w] + 0.1) / size) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0


def test_language_model_scores_do_not_depend_on_the_dictionary(docs, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "NODES", 50)
    assert scores() == pytest.approx(whole, rel=1e-9)


def test_language_model_contexts_run_across_words(spark):
    rng = random.Random(6)
    # No word comes twice in a text, so the text's own words predict nothing.
    texts = [" ".join(f"{rng.choice('abc')}{k}{rng.choice('xy')}" for k in rng.sample(range(30), 12)) for _ in range(40)]
    texts += ["", "a", "b2 é"]
    follow = defaultdict(Counter)

    def steps(text):
        data = b" " + b"".join(w + b" " for w in text.encode().split()) + b"\n"
        for i in range(1, len(data)):
            yield [data[k:i] for k in range(max(0, i - 6), i + 1)], data[i]

    def cost(contexts, byte):
        chance, gone = 1.0, set()
        for followers in (follow[c] for c in contexts if c in follow):
            left = {b: n for b, n in followers.items() if b not in gone}
            if byte in left:
                return math.log10(chance * left[byte] / (sum(left.values()) + len(left)))
            if left:
                chance *= len(left) / (sum(left.values()) + len(left))
            gone |= set(followers)
        return math.log10(chance / (257 - len(gone)))

    for text in (t for i, t in enumerate(texts) if i % 3):
        for contexts, byte in steps(text):
            for c in contexts:
                follow[c][byte] += 1
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                      F.col("doc_id") % 3 != 0).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(
        {i: sum(cost(*s) for s in steps(t)) for i, t in enumerate(texts)}, rel=1e-9)


def test_trie_chances_add_up_to_one_at_most():
    keys, _ = language_model.longest_grams(pa.array([b"the", b"then", b"cat", b""], pa.binary()))
    size = keys >> np.uint64(56)
    parts = [language_model._summed(language_model._suffix(keys[size >= k], k), np.ones((size >= k).sum()))
             for k in range(1, 8)]
    trie = language_model.ContextTrie.build(*(np.concatenate(x) for x in zip(*parts)))
    for context in (b" ", b" th", b"xq"):
        grams = [context + bytes([b]) for b in range(256)]
        packed = np.array([int.from_bytes(g, "big") | len(g) << 56 for g in grams], np.uint64)
        assert 0.99 < (10 ** trie.log10(packed)).sum() <= 1 + 1e-9


def test_toxicity_learns_a_pair_that_neither_term_shows(docs, none):
    rng = random.Random(1)
    rows = []
    for i in range(1200):  # made up: only an insult together with a group counts as toxic
        insult, group = i % 2, i // 2 % 2
        words = [f"plain{rng.randrange(40)}" for _ in range(20)] + ["dimwit"] * insult + ["martians"] * group
        rows.append((" ".join(words), insult * group))
    frame = pd.DataFrame(rows, columns=["text", "label"])
    model = toxicity.fit(frame[:800])
    found = model.score(pa.array(frame.text[800:])) >= 0.5
    assert (found == (frame.label[800:] == 1)).mean() > 0.99
    assert toxicity.score_toxicity(docs, model).where("toxicity BETWEEN 0 AND 1").count() == len(_texts())
    assert toxicity.score_toxicity(none, toxicity.fit(frame[:0])).count() == 0


def test_toxicity_learns_terms_that_mean_nothing_alone():
    rng = random.Random(1)
    rows = []
    for i in range(1200):  # made up: each of the two words is as common in either class
        insult, group = i % 2, i // 2 % 2
        words = [f"plain{rng.randrange(40)}" for _ in range(20)] + ["dimwit"] * insult + ["martians"] * group
        rows.append((" ".join(words), int(insult == group)))
    frame = pd.DataFrame(rows, columns=["text", "label"])
    model = toxicity.fit(frame[:800])
    assert ((model.score(pa.array(frame.text[800:])) >= 0.5) == (frame.label[800:] == 1)).mean() > 0.99


def test_pair_deviance_equals_a_sum_over_texts():
    rng = np.random.default_rng(4)
    there, truth = (rng.random((60, 7)) < 0.4).astype(np.float32), (rng.random(60) < 0.3).astype(float)
    expected = np.zeros(7)
    for a in range(7):
        given = truth[there[:, a] == 1]
        for b in range(7):
            labels = truth[(there[:, a] == 1) & (there[:, b] == 1)]
            parts = [((labels == c).sum(), (given == c).mean()) for c in (0, 1)]
            expected[b] = max(expected[b], 2 * sum(k * math.log(k / len(labels) / p) for k, p in parts if k))
    assert toxicity.pair_deviance(there, truth) == pytest.approx(expected, abs=1e-9)


def test_quality_tells_shouted_lines(docs, none):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        lines = [" ".join(f"word{rng.randrange(90)}" for _ in range(12)) for _ in range(4)]
        rows.append(("\n".join(x.upper() + "!!" if i % 2 and k else x for k, x in enumerate(lines)), 1 - i % 2))
    frame = pd.DataFrame(rows, columns=["text", "label"])
    model = quality.fit(frame[:300])
    assert ((model.score(pa.array(frame.text[300:])) >= 0.5) == (frame.label[300:] == 1)).mean() > 0.95
    assert quality.score_quality(docs, model).where("quality BETWEEN 0 AND 1").count() == len(_texts())
    assert quality.score_quality(none, quality.fit(frame[:0])).count() == 0


def test_language_of_made_up_alphabets(docs, none):
    rng = random.Random(1)
    make = {"a": "abcde", "b": "efghi"}
    rows = [("".join(rng.choice(make[k] + " ") for _ in range(150)), k) for k in make for _ in range(40)]
    network = language.fit(pd.DataFrame(rows, columns=["text", "label"]), steps=40)
    names, _ = network.predict(pa.array([t for t, _ in rows] + [None, "12 3", ""]))
    assert names == [k for _, k in rows] + ["und"] * 3
    assert language.predict_language(docs, network).where("lang_score BETWEEN 0 AND 1").count() == len(_texts())
    assert language.predict_language(none, network).count() == 0
