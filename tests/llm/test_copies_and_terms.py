"""Equal texts, source divergence and phrases against brute force, on small
rows made up here: nulls, empty and long texts, repeated rows, ties, extra
columns and empty tables."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from sitemill.llm.collocations import collocations
from sitemill.llm.exact_dedup import PRIMES, equal_texts
from sitemill.llm.source_divergence import source_divergence

# Some names clash with those that the operators use inside.
SCHEMA = "doc_id long, text string, source string, lang string, n long, mark long, term string, block int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x", 3) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["the", "of", "New", "york", "CITY", "naïve", "x\x01y", "\x00", "b2b", "rare", "é"]
    texts = [None, "", " \t\n", "One", "one", "a\x00", "a\x00\x00", "a"]
    for _ in range(60):
        parts = [draw.choice(words) for _ in range(draw.randrange(1, 40))]
        texts.append("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "new york city "]) for p in parts))
    texts += ["new  york city of the"] * 30 + ["".join(draw.choice("ab") for _ in range(3000))] * 3
    made = [(i * 7 % 1009, t, draw.choice([None, "s1", "s2", "s 3"]), draw.choice([None, "en", "en", "de"])) for i, t in enumerate(texts)]
    return [*made, made[40], made[-1], (None, "one", "s1", "en"), (None, "alone", "s1", "fr"), (None, None, None, None)]


@pytest.mark.parametrize("piece,primes", [(1 << 20, PRIMES), (64, PRIMES), (64, ((3, 2), (2, 1)))])
def test_equal_texts(spark, rows, piece, primes):
    """One piece or many for each text; tiny primes make different texts collide."""
    groups = collections.defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    want = []
    for text, docs in groups.items():
        keep = max((d for d in docs if d is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(d, keep, len(docs), d == keep, digest) for d in docs]
    got = equal_texts(table(spark, rows), digest=True, piece=piece, primes=primes).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert equal_texts(table(spark, rows).limit(0)).count() == 0


def divergence(rows, top):
    held, occurs, groups = collections.defaultdict(set), collections.Counter(), set()
    for i, (_, text, source, lang) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            held[lang, term].add(i)
            occurs[lang, source, term] += 1
            occurs[lang, None, term] += 1
    found = []
    for lang, source in groups:
        terms = [t for (of, t), docs in held.items() if of == lang and len(docs) >= 3]

        def shares(group):
            total = sum(occurs[lang, group, t] for t in terms)
            return {t: 1 + 10**9 * (occurs[lang, group, t] + 1) // (total + len(terms)) for t in terms}

        p, q = shares(source), shares(None)
        pairs = []
        for of, other in groups:
            if of == lang and other != source:
                theirs = shares(other)
                pairs.append((-sum((p[t] - theirs[t]) ** 2 // theirs[t] for t in terms), other.encode()))
        more = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if occurs[lang, source, t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", sorted(more)[:top])):
            found += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(sorted(items), 1)]
    return sorted(found)


@pytest.mark.parametrize("block,top", [(1 << 14, 200), (4, 3)])
def test_source_divergence(spark, rows, block, top):
    got = source_divergence(table(spark, rows), top=top, block=block).collect()
    assert sorted(map(tuple, got)) == divergence(rows, top)
    assert source_divergence(table(spark, rows).limit(0)).count() == 0


def phrases(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, _, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, of in counts.items():
        known = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= of[p[i:j]]
        }
        scored = []
        for p, a in known.items():
            if p not in inside:
                n = total[lang]
                score, _, left, right = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right, n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("least,top", [(2, 2000), (5, 7)])
def test_collocations(spark, rows, least, top):
    want = phrases(rows, least, top)
    assert len(want) > 10
    assert sorted(map(tuple, collocations(table(spark, rows), least, top).collect())) == want
    assert collocations(table(spark, rows).limit(0)).count() == 0
