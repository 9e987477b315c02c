"""Ranked search, URL rules and conversation repair against brute force, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from padron.llm import conversation_repair, lexical_search, turn_alignment, url_filter

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(UPPER))


def _ranking(docs, items):
    """Every item's ten best texts, scored one by one."""
    counts = {i: Counter(_terms(t)) for i, t in docs if _terms(t)}
    number, length = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, wanted in items.items():
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            scores.append((-score, doc))
        out += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:10])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["THE", "the", "Ärger", "ärger", "x1", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    made = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=rng.choice([1, 4, 30, 200]))) for _ in range(300)]
    return [*made, *made[:20], None, "", " .,\n", "w3 " * 5000]


def test_search_equals_brute_force(spark, texts):
    docs = list(enumerate(texts))
    asked = [(1, texts[3]), (2, texts[7]), (2, "x1 extra"), (3, None), (4, "?!"), (5, "unknown"), (6, texts[7]), (7, "W5 w5 w9")]
    items = {}
    for item, text in asked:
        items.setdefault(item, set()).update(_terms(text))
    frames = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1)).withColumn("rank", F.lit(1)),
              spark.createDataFrame(asked, "item_id long, text string").withColumn("doc_id", F.lit(1)))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for rows in ("25", size):  # small batches make the bounds of earlier ones count
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            found = lexical_search.search(frames[0].repartition(2), frames[1]).collect()
            assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == _ranking(docs, items)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_search_in_several_passes_and_empty_tables(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(i, texts[i]) for i in range(9)], "item_id long, text string")
    whole = lexical_search.search(docs, items).collect()
    monkeypatch.setattr(lexical_search, "TERMS", 40)
    assert sorted(lexical_search.search(docs, items).collect()) == sorted(whole)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_pairs_bound_scores_more_tightly_than_terms():
    # Two terms that never meet: their pair bounds any text by the larger of both.
    batch = pa.RecordBatch.from_pydict({"doc": [1, 2], "length": [3, 3], "terms": [[0], [1]], "counts": [[3], [3]]})
    lists = lexical_search.Postings(batch, lexical_search.np.array([700, 700]), 2, 6)
    assert lists.pair_bound(0, 1) == lists.highest[0] == lists.highest[1]


RULES = [url_filter.Rule(*r) for r in (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "a.b.com", ""), ("allow", "b.com", "/é"))]


def _judged(url):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
    host = host.translate(UPPER)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def test_url_rules_equal_brute_force(spark, monkeypatch):
    urls = [None, "", "no scheme.org/", "http://", "http://org", "http://org/", "HTTPS://WWW.Example.ORG/es/1?x=://y.com/de/",
            "http://example.org/en/12", "http://forg/", "http://x.com/de", "http://x.com/de/#a", "http://com/fr/?q", "ftp://a.b.com",
            "http://b.com/éa", "http://z.a.b.com/é", "x://y://com/de/", "http://example.org?/es/", "http://example.org/ES/",
            "http://a\nb.org/\nc", "http://.org/", "http://" + "a." * 3000 + "com/de/" + "b" * 9000] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: _judged(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, [], otherwise="block").collect()} == {"block"}


def test_stored_strings_tell_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digests", lambda keys: lexical_search.np.array([len(k) % 2 for k in keys], "u8"))
    url_filter.write_rules(RULES, str(tmp_path / "rules"))
    stored = url_filter.RuleFile(str(tmp_path / "rules"))
    keys = [r.host + r.path for r in RULES] + ["other/", "other//"]
    rows = stored.find(pa.array(keys))
    assert [stored.keys[r].as_py() for r in rows[:-2]] == keys[:-2] and (rows[-2:] == -1).all()


def _cheapest(turns):
    """Least cost and first edits, from the best way to every possible last speaker after each turn."""

    def inserted(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                new = "a" if last == "u" else "u"
                ways[new] = min(ways.get(new, (99 ** 9, "")), (cost + 2, edits + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for turn in turns:
        after = {}
        for last, (cost, edits) in ways.items():
            options = [(last, cost + 3, "D")]
            if turn != turn_alignment.DROP:
                new, broken = "a" if last == "u" else "u", turn.isupper()
                same = turn.lower() == new
                options.append((new, cost + broken + 2 * (not same), "K" if same else "R"))
                if not last and turn in "sS":
                    options.append(("s", cost + broken, "K"))
            for speaker, total, edit in options:
                after[speaker] = min(after.get(speaker, (99 ** 9, "")), (total, edits + edit))
        ways = inserted(after)
    return min(way for last, way in ways.items() if last in ("", "a"))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_alignment_is_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(turn_alignment, "BLOCK", block)
    turn_alignment.align_block.cache_clear()
    rng = random.Random(block)
    for _ in range(1500):
        turns = "".join(rng.choice("ssuuuaaaUASx-") for _ in range(rng.randrange(12)))
        assert turn_alignment.align(turns) == _cheapest(turns)
    turns = "".join(rng.choice("uaaUx-") for _ in range(700))
    assert turn_alignment.align(turns) == _cheapest(turns)


def _expected_audit(turns):
    """Report and digest of one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, letters, faults, lines = set(), "", Counter(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen else
                 "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = _cheapest(letters)
    left, last = iter(rows), "a"
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = (role or "")[:1] if edit == "K" else "a" if last == "u" else "u"
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text or ''}")
    initials = [(r or "x")[:1] for _, r, _ in rows]
    numbers = {n for n, _, _ in rows if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
            faults["truncated"], sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repaired_conversations_equal_brute_force(spark):
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?\n", "and then", " ", "", None, "Long " * 4000 + "end."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None]),
             rng.choice(texts[:3] + texts if n < 20 else [f"Turn {n}.", "cut"]), 0)
            for c in range(60) for n in range(rng.choice([1, 2, 5, 8]) if c else 900)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in [*range(61), 5]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.audit_conversations(turns.repartition(3), ids).collect()}
    expected = {c: _expected_audit([r[1:4] for r in rows if r[0] == c]) for c in range(61)}
    assert found == expected
    assert expected[60] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_repair.audit_conversations(turns.limit(0), ids.limit(0)).count() == 0
