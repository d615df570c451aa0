"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.llm import shingle_join
from civicstat.llm import bilinear_model
from civicstat.llm.bilinear_model import first_table, group_borders, log_probabilities, score_documents
from civicstat.llm.chat_format import format_chats
from civicstat.llm.components import connected_components
from civicstat.llm.hamming_search import nearest_codes, sign_codes
from civicstat.llm.host_reputation import judge_urls
from civicstat.llm.importance_resampling import largest, resample_documents
from civicstat.llm.language_centroids import identify_languages
from civicstat.llm.secret_scan import find_secrets, ordinary_names, randomness, redact_secrets, scan_secrets
from civicstat.llm.sequence_packing import pack_documents
from civicstat.llm.shingle_join import drop_near_duplicates, shingle_components
from civicstat.llm.suffix_arrays import benchmark_matches, drop_contaminated

DOCS = "doc_id long, text string, lang string, source string, n_chars long, class string, row string, item string"


def words(rng, n, letters="abcdefgh"):
    return [rng.choice(letters) + rng.choice(letters) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with near and exact copies, and odd ones: null, empty, one word, no letters, one very long."""
    rng = random.Random(3)
    found = [" ".join(words(rng, rng.randint(5, 60))) for _ in range(60)]
    for k in range(20):
        changed = found[k].split()
        changed[rng.randrange(len(changed))] = "Ä" + str(k)
        found.append(" ".join(changed).upper())
    found += found[:5] + [None, "", "  \n", "One", "one", "12 34 !?", " ".join(words(rng, 30_000))]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in a table with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "xx", None if k % 7 == 0 else f"s{k % 3}", 0, "c", "r", "i") for k, t in texts.items()], DOCS)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{k: 0 for k in range(1, 31)}, **{k: 100 for k in range(101, 130)}}


def test_components_of_hubs_whose_neighbours_are_dealt_out(spark):
    links = [(5000, k) for k in range(1000, 2000)] + [(6000, k) for k in range(2000, 2500)] + [(1999, 2000), (9000, 9001)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{k: 1000 for k in [*range(1001, 2500), 5000, 6000]}, 9001: 9000}
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize(("length", "percent", "part"), [(4, 85, 4096), (5, 80, 4096), (1, 50, 4096), (1, 50, 5)])
def test_shingle_components_match_brute_force(spark, docs, texts, monkeypatch, length, percent, part):
    monkeypatch.setattr(shingle_join, "PART_CLASSES", part)
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_components(spark, docs, length, percent).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}


def test_large_groups_are_compared_in_full(spark, monkeypatch):
    """Near copies of two texts that share a passage, and one that resembles a single copy only."""
    monkeypatch.setattr(shingle_join, "PART_CLASSES", 6)
    rng = random.Random(5)
    shared = words(rng, 30)
    rows = []
    for original in (shared + words(rng, 30), shared + words(rng, 30)):
        for k in range(40):
            copy = list(original)
            copy[30 + k % 30] = f"changed{k}"
            rows.append(copy)
    rows.append(rows[7][:50] + [f"new{k}" for k in range(7)] + rows[7][57:])
    found = shingle_components(spark, spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string"), 1, 75)
    sets = [set(r) for r in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(root))


def test_near_duplicates_leave_one_of_each(spark, docs):
    kept = drop_near_duplicates(spark, docs, 1, 80)
    assert kept.columns == docs.columns and {0, 5, 85, 86} <= {r["doc_id"] for r in kept.collect()}
    assert kept.where("doc_id between 80 and 84").count() == 0


def test_benchmark_matches_are_found_word_by_word(spark, docs, texts):
    items = {1: " ".join(texts[3].split()[:14]), 2: texts[4].upper(), 30: "One", 4: None, 5: "?!", 6: texts[91][3000:3100]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = {r["doc_id"]: r for r in benchmark_matches(spark, docs, benchmark).collect()}
    assert len(found) == len(texts)
    for k, text in texts.items():
        w, hit, names = split(text), set(), set()
        for name, item in items.items():
            t = split(item)
            size = min(10, len(t))
            windows = {tuple(t[i : i + size]) for i in range(len(t) - size + 1)} if t else set()
            for i in range(len(w) - size + 1 if t else 0):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(w), len(hit), sorted(names))
    left = {r["doc_id"] for r in drop_contaminated(spark, docs, benchmark).collect()}
    assert left == {k for k, r in found.items() if not r["n_hit"]}


def test_packing_keeps_every_character_and_no_conflict(spark, docs, texts):
    found = pack_documents(spark, docs, capacity=500).collect()
    pieces = {}
    for row in found:
        assert len(row["text"]) == row["n_chars"] <= 500
        ends = np.cumsum([0, *row["lengths"]])
        assert [row["text"][a:b] for a, b in zip(ends, ends[1:])] == [texts[d][s : s + 500] for d, s in zip(row["doc_ids"], row["starts"])]
        sources = [None if d % 7 == 0 else d % 3 for d in row["doc_ids"]]
        assert len(set(sources)) == len(sources)
        for doc, start in zip(row["doc_ids"], row["starts"], strict=True):
            pieces.setdefault(doc, []).append((start, texts[doc][start : start + 500]))
            assert texts[doc][start : start + 500] in row["text"]
    assert {d: "".join(t for _, t in sorted(p)) for d, p in pieces.items()} == {k: t for k, t in texts.items() if t}


def test_near_copies_are_packed_apart(spark):
    rows = [(k, f"text {k:03}", f"s{k}", k % 5 if k < 40 else None) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    found = pack_documents(spark, docs, capacity=80, cluster="copies").collect()
    assert sum(len(r["doc_ids"]) for r in found) == 60
    for row in found:
        groups = [d % 5 for d in row["doc_ids"] if d < 40]
        assert len(set(groups)) == len(groups)


def test_secrets(spark):
    """The credentials here are made up for the test."""
    key = "Zk3vQ9xT1mB7nL5cR8wY2hJ6"
    text = f"ä password = 'hunter22' AKIA{'Q7' * 9} {'0a1b' * 7} token: ab {key} antidisestablishmentarianism"
    spans = [(kind, text[a:b]) for a, kind, b in find_secrets(text)]
    assert spans == [("assign", "password = 'hunter22"), ("access", "AKIA" + "Q7" * 9), ("hex", "0a1b" * 7), ("random", key)]
    assert randomness(key) > 0.01 > randomness("thethethethethethethethe")
    docs = spark.createDataFrame([(1, text, 5), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    assert [len(r["finds"]) for r in scan_secrets(spark, docs).orderBy("doc_id").collect()][1:] == [0, 0]
    first = redact_secrets(spark, docs).orderBy("doc_id").first()
    assert "hunter22" not in first["text"] and first["n_chars"] == len(first["text"])


def test_random_strings_are_found_in_a_single_text(spark):
    """The key is made up for the test."""
    key = "7C1E09B4D25FA8366E0B9DC417F2A35880DE61CB"
    docs = spark.createDataFrame([(1, f"see {key} and someLongVariableNameHere or other_name_with_words")], "doc_id long, text string")
    assert [(f["kind"], f["start"], f["end"]) for f in scan_secrets(spark, docs).first()["finds"]] == [("random", 4, 44)]
    assert redact_secrets(spark, docs).first()["text"].startswith("see [secret] and some")


def test_keys_with_slashes_are_found_and_paths_are_not():
    """The keys are made up for the test."""
    key, plain = "h7Qd/V2mXz9Lk4Tb/Rw8Ys1Nf+Gc6Jp3Ae/Uo5Hi", "Zk3vQ9xT1mB7nL5cR8wY2hJ6"
    text = f"{key} https://example.org/articles/statistics/population {plain}/reports/municipal/payments/monthly/of/all/states"
    assert [text[a:b] for a, _, b in find_secrets(text)] == [key, plain]


@pytest.mark.parametrize(("least", "most", "missed"), [(20, 23, 0.1), (23, 26, 0.08), (26, 32, 0.05), (32, 60, 0.03)])
def test_false_and_missed_finds_stay_below_their_shares(least, most, missed):
    """All keys and names are made up for the test."""
    rng = random.Random(least)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    names, keys = ordinary_names(least, most, 1000, seed=1), ["".join(rng.choices(letters, k=rng.randrange(least, most))) for _ in range(1000)]
    assert sum(bool(find_secrets(name)) for name in names) <= 0.02 * len(names)
    assert sum(not find_secrets(key) for key in keys) <= missed * len(keys)


def test_keys_with_dashes_are_found():
    """The keys are made up for the test."""
    rng = random.Random(3)
    keys = ["-".join("".join(rng.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12)) for _ in range(200)]
    assert sum(find_secrets(f"id {key}.") == [(3, "random", 39)] for key in keys) >= 195
    assert not find_secrets("a-well-known-name-with-many-dashes and 2024-01-02-report-of-the-year")


def test_pattern_finds_match_a_search_by_character():
    """Made-up fragments of credentials in random order."""
    rng, low = random.Random(2), "0123456789abcdef"
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
    pieces = ["password", "Passwd", "api_key", "APIKEY", "token", "secret", "=", ":", " ", '"', "'", "ä", "abc", "xyz789", "AKIA", "Q7" * 8, "0a1b" * 6, "f", "\n"]

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(text, at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n), None)
        if name is None:
            return None
        at += len(name)
        at = run(text, at + (text[at : at + 1] in ("'", '"')) if text[at : at + 1] else at, " ")
        if text[at : at + 1] not in (":", "="):
            return None
        at = run(text, at + 1, " ")
        at += text[at : at + 1] in ("'", '"') if text[at : at + 1] else 0
        end = run(text, at, value)
        return (end, end - at >= 6) if end > at else None

    for _ in range(400):
        text, expected = "".join(rng.choices(pieces, k=14)), []
        for kind in ("assign", "access", "hex"):
            at = 0
            while at < len(text):
                if kind == "assign":
                    end, good = assigned(text, at) or (at, False)
                elif kind == "access":
                    end = run(text, at + 4, set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")) if text.startswith("AKIA", at) else at
                    end, good = (end, True) if end - at >= 20 else (at, False)
                else:
                    end = run(text, at, low)
                    good = end - at >= 24
                if good:
                    expected.append((at, kind, end))
                at = max(end, at + 1)
        order = ("assign", "access", "hex")
        found = [f for f in find_secrets(text) if f[1] != "random"]
        assert found == sorted(expected, key=lambda f: (f[0], order.index(f[1]))), text


def test_languages_are_told_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(words(rng, 30, "abcdef" if k % 2 else "defghi")), "odd" if k % 2 else "even", k % 3 == 0) for k in range(120)]
    rows += [(200, None, "odd", True), (201, "12 !", "odd", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held boolean")
    found = {r["doc_id"]: r for r in identify_languages(spark, docs, ~F.col("held")).collect()}
    right = [found[k]["lang_pred"] == lang for k, _, lang, held in rows[:120] if held]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r["score"] <= 1 for r in found.values())
    assert found[200]["lang_pred"] == found[201]["lang_pred"] == "und" and found[201]["rejected"] and not found[1]["rejected"]


def test_every_labelled_text_teaches_its_language(spark):
    """Half of a language is written in other letters; a part of the texts chosen by this hash would miss it."""
    rng = random.Random(12)
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    late = {r["id"] for r in spark.range(2400).where(chance > 0.4).collect()}
    rows = [(k, " ".join(words(rng, 12, "uvwxyz" if k in late else "abcdef")), "one") for k in range(2400)]
    rows += [(3000 + k, " ".join(words(rng, 12, "defxyz")), "two") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(spark, docs).collect()}
    assert sum(found[k]["lang_pred"] == "one" and not found[k]["rejected"] for k in late) >= 0.97 * len(late)


def test_unknown_languages_are_rejected_and_short_texts_are_not(spark):
    rng = random.Random(6)
    text = lambda n, letters: " ".join(words(rng, n, letters))
    rows = [(k, text(60, "abcdef" if k % 2 else "defghi"), "odd" if k % 2 else "even") for k in range(400)]
    rows += [(1000 + k, text(60, "fghijklm"), None) for k in range(20)] + [(2000 + k, text(4 + k, "abcdef"), None) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rejected = [r["doc_id"] for r in identify_languages(spark, docs).where("rejected").collect()]
    assert sum(1000 <= k < 2000 for k in rejected) == 20 and sum(k >= 2000 for k in rejected) <= 2 and len(rejected) <= 30


def test_scores_are_right_and_beat_word_frequencies(spark):
    rng = random.Random(8)
    rows = [(k, " ".join("a b c d".split() * rng.randint(3, 20)) + f" Ä{k % 50}") for k in range(200)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_documents(spark, docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {k: [*lower(t).split(), None] for k, t in rows}
    counts = Counter(w for k, own in tokens.items() if k % 4 for w in own)
    every = counts.total() + len(counts) + 1
    for k, own in tokens.items():
        assert found[k]["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / every) for w in own))
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(own), sum(w in counts for w in own))
    held = [r for k, r in found.items() if k % 4 == 0 and k < 900]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)


def test_scores_tell_what_follows_each_of_many_words(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(f"a{n} b{n}" for n in rng.choices(range(300), k=40))) for k in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_documents(spark, docs, F.col("doc_id") >= 50).where("doc_id < 50").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.75 * held[1]


@pytest.mark.parametrize("words", [0, 1, 7, 500])
def test_token_probabilities_add_up_to_one(words):
    borders, leaves = group_borders(words), np.arange(words + 2)
    table, _ = first_table(1000 / (leaves + 1), borders)
    table += np.random.default_rng(2).normal(0, 0.5, table.shape).astype("float32")
    before = np.full(words + 2, words // 2)
    assert (10 ** log_probabilities(table, borders, leaves, before, before[::-1])).sum() == pytest.approx(1, abs=1e-4)


def test_resampling_prefers_good_documents(spark):
    rng = random.Random(9)
    rows = [(k, " ".join(words(rng, 40) + (["junk"] * 10 if k % 4 == 0 else []))) for k in range(400)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 4 != 0) for k in range(0, 400, 3)], "doc_id long, good boolean")
    kept = {r["doc_id"] for r in resample_documents(spark, docs, labels).collect()}
    assert sum(k % 4 != 0 for k in kept) >= 0.95 * len(kept) and len(kept) == round(0.7463 * 401)
    values = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3]], "v double")
    assert largest(values, "v", 2).count() == 4 and largest(values, "v", 0).count() == 0


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 64)).astype("float32")
    vectors[50:120] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500, None)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_codes(spark, codes, codes.where("vec_id % 50 = 0"), k=5).collect()
    for query in range(0, 300, 50):
        distance = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1)
        best = [(d, k) for d, k in sorted(zip(distance.tolist(), range(300), strict=True)) if k != query][:5]
        assert sorted((r["distance"], r["vec_id"]) for r in found if r["query_id"] == query) == best


def test_urls(spark):
    """Made-up hosts: all known pages of one are bad, those of the others good."""
    rows = [(k, f"http://{'bad' if k % 5 == 0 else f'h{k % 5}'}.example.net/{k}", k % 5 != 0) for k in range(400)]
    rows += [(900, "HTTP://A.Org/x?y://z", None), (901, None, None), (902, "no address", None), (903, "x://norg/", None),
             (904, "x://bad.example.net/new#f", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, {"org/": "block", "a.org/x": "allow"}).collect()}
    assert found[900] == ("a.org", "/x", "a.org/x", "allow") and found[901] == found[902] == ("", "", None, "allow")
    assert found[903] == ("norg", "/", None, "allow") and found[904] == ("bad.example.net", "/new", None, "block")
    assert found[1][3] == "allow" and len(found) == len(rows)


def test_sites_of_a_government_have_reputations_of_their_own(spark):
    """Made-up hosts."""
    rows = [(k, f"http://{'bad' if k % 2 else 'good'}.gov.br/{k}", k % 2 == 0) for k in range(200)] + [(900, "http://www.bad.gov.br/", None), (901, "http://www.good.gov.br", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, {}).where("page_id >= 900").collect()} == {900: "block", 901: "allow"}
    assert judge_urls(pages.limit(0), {}).count() == 0


def test_chats_keep_the_longest_snapshot(spark):
    """Made-up turns: 2 continues 1, 3 equals 2, 4 differs, 5 is long and has odd rows."""
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (3, 1, "assistant", "yes"), (4, 0, "user", "hi"), (4, 1, "user", None), (None, 0, "user", "hi")]
    turns += [(5, k, None, "<|im_end|>") for k in range(600)] + [(6, k, None, "<|im_end|>") for k in range(500)]
    found = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"] for r in found} == {2, 4, 5}
    text = {(r["conv_id"], r["part"]): r["text"] for r in found}
    assert text[2, 0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert sum(r["n_turns"] for r in found if r["conv_id"] == 5) == 600 and "unknown\n<im_end><|im_end|>" in text[5, 2]


def test_equal_contexts_share_the_sums_of_their_probabilities(monkeypatch):
    borders, summed, log_sums = group_borders(200), [], bilinear_model._log_sums
    table, _ = first_table(1000 / (np.arange(202) + 1), borders)
    monkeypatch.setattr(bilinear_model, "_log_sums", lambda query, rows: summed.append(len(query)) or log_sums(query, rows))
    leaves, before = np.tile([150, 160], 50), np.tile([7, 9], 50)
    found = log_probabilities(table, borders, leaves, before, before)
    assert sum(summed) == 4 and len(set(found)) == 2


def test_slopes_are_summed_by_row():
    rng = np.random.default_rng(5)
    row = rng.permutation(np.repeat(np.arange(60), np.arange(60) // 2 + 1))
    slope, wanted = rng.normal(size=(len(row), 25)).astype("float32"), np.zeros((60, 25))
    np.add.at(wanted, row, slope)
    found, sums = bilinear_model._row_sums(row, slope)
    assert sorted(found) == list(range(60)) and sums == pytest.approx(wanted[found], abs=1e-4)


def test_empty_tables(spark, docs):
    none, some = docs.limit(0), docs.limit(3)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (shingle_components(spark, none), benchmark_matches(spark, none, benchmark), pack_documents(spark, none),
                  scan_secrets(spark, none), identify_languages(spark, none), score_documents(spark, none),
                  resample_documents(spark, none, labels)):
        assert found.count() == 0
    assert benchmark_matches(spark, some, benchmark).where("n_hit = 0").count() == 3
    assert resample_documents(spark, some, labels).count() == 3


def test_scores_do_not_depend_on_how_files_are_split(spark):
    rng = random.Random(12)
    rows = [(k, " ".join(f"a{n} b{n}" for n in rng.choices(range(40), k=30))) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in score_documents(spark, docs.repartition(n)).collect()} for n in (1, 16))
    assert one == pytest.approx(many, rel=1e-3)
