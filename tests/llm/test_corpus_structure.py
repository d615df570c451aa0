"""Source comparison, article extraction and the prefix trie against brute force, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.llm import prefix_trie as trees
from civicstat.llm import source_divergence as divergence
from civicstat.llm.prefix_trie import digest_ends, prefix_trie
from civicstat.llm.source_divergence import pair_sums, source_divergence
from civicstat.llm.text_density import extract_articles, main_text


def divergence_rows(rows, least_docs, top):
    """All differences word by word."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= least_docs]
        columns = {source: own for (other, source), own in counts.items() if other == lang}

        def share(own):
            every = sum(own[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (own[t] + 2) // every for t in terms}

        shares, usual = {s: share(own) for s, own in columns.items()}, share(sum(columns.values(), Counter()))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in shares.items():
            pairs = [(-sum(differ(p[t], q[t]) for t in terms), other) for other, q in shares.items() if other != source]
            best = [(-differ(p[t], usual[t]), t) for t in terms if columns[source][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("words", [2_000, 3])
def test_source_differences_match_a_count_word_by_word(spark, monkeypatch, words):
    monkeypatch.setattr(divergence, "WORDS", words)
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(["a", "B", "Äb", "ß", "c-d", "é7f"], range(1, 7), k=rng.randint(0, 12))), rng.choice(["x", "y", None]),
             rng.choice(["s", "t", "u", None])) for _ in range(120)]
    rows += [(None, "x", "silent"), ("only once", "z", "s"), ("", "z", "t"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "text string, lang string, source string, term string")
    found = [tuple(r) for r in source_divergence(spark, docs, 10, 3).collect()]
    assert set(found) == divergence_rows(rows, 10, 3) and len(found) == len(set(found))
    assert source_divergence(spark, docs.limit(0)).count() == 0


def test_runs_give_the_same_sums_as_single_words():
    columns = np.random.default_rng(3).choice([1, 1, 1, 5, 9], (4, 50)).astype(np.int64) * 10**8
    for k, sums in pair_sums(columns):
        assert sums.tolist() == [int(divergence.difference(columns[k], other).sum()) for other in columns[k + 1:]]


ARTICLE = "<h1>Rivers &amp; lakes</h1><p>The first <b>long</b> paragraph tells\n of water.<p>Short.</p><ul><li>one fish<li>two fish</ul>"
ARTICLE_TEXT = "Rivers & lakes\nThe first long paragraph tells of water.\nShort.\none fish\ntwo fish"
AROUND = ("<html><head><title>T</title><script>var x = '<p>no</p>';</script></head><body><header>Site name</header>"
          "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on all of these pages, as everybody does.</div>{}"
          "<div id=comments><p>A reader's long comment about the whole article, which isn't part of it.</div>"
          "<form><label>Name</label></form><footer>Imprint and a long line of legal text that nobody reads.</footer>")


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<nav><a href=/>Home</a></nav>", ""), ("a<br>b &#228; &lt;c&gt;", "a b ä <c>"),
    (AROUND.format(f"<article>{ARTICLE}</article>"), ARTICLE_TEXT),
    (AROUND.format(f"<div id=page><div>{ARTICLE}</div></div>"), ARTICLE_TEXT),
    (AROUND.format(f"<article>{ARTICLE}<aside>Aside</aside><p>End</article>"), ARTICLE_TEXT + "\nEnd"),
    (f"<form><div>{ARTICLE}</div></form>", ARTICLE_TEXT),
    ("<div>" * 3000 + "deep" + "</div>" * 10, "deep"),
    ("<table><tr><td>a<td>b<tr><td>c</table></p></b>", "a b\nc"),
])
def test_articles_are_cut_out_of_pages(html, text):
    """Made-up pages."""
    assert main_text(html) == text


def test_link_lists_lose_against_text():
    links = "".join(f"<li><a href=/{k}>Another story with a long headline {k}</a>" for k in range(40))
    body = "".join(f"<p>Paragraph {k} has a good number of words that belong to the story itself.</p>" for k in range(5))
    found = main_text(f"<body><div><ul>{links}</ul></div><div><h1>Story</h1><div>{body}</div></div>")
    assert found.split("\n")[0] == "Story" and len(found.split("\n")) == 6 and "Another" not in found


def test_all_pages_are_returned(spark):
    rows = [(1, "u", "<p>a", "x"), (1, "u", "<p>a", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(str, extract_articles(spark, pages).collect())) == sorted(
        ["Row(page_id=1, url='u', text='a')"] * 2 + ["Row(page_id=None, url=None, text='')"])
    assert extract_articles(spark, pages.limit(0)).count() == 0


def trie_rows(conversations):
    members, children, totals = defaultdict(list), Counter(), defaultdict(Counter)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            totals[node[:depth]].update(leaves=not children[node], saved=(len(own) - 1) * len(node[-1][1]) if node else 0)
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], totals[node]["leaves"],
             totals[node]["saved"], sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    """Made-up turns: shared beginnings, equal conversations, one long one, null values and ids without turns."""
    monkeypatch.setattr(trees, "BLOCK", 7)
    monkeypatch.setattr(trees, "IDS", 16)
    rng = random.Random(4)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "a", "bb"])) for _ in range(rng.randint(1, 6))) for c in range(80)}
    conversations |= {c: conversations[3] for c in range(100, 140)} | {200: conversations[3] + tuple(("user", str(k)) for k in range(40))}
    rows = [(c, turn or None, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    silent = spark.createDataFrame([(900,), (901,), (3,), (None,)], "conv_id long")
    trie = prefix_trie(spark, turns, silent)
    found = trie.nodes.join(digest_ends(spark, trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    assert {tuple(r) for r in found.collect()} == trie_rows(conversations | {900: (), 901: ()})
    assert prefix_trie(spark, turns.limit(0)).nodes.count() == 0
    assert prefix_trie(spark, turns.limit(0), silent).nodes.count() == 1
