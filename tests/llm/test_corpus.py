"""Corpus operators against brute force on small rows, odd ones included.

All texts, credentials and insults here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfsort.llm import jaccard_join, packing
from shelfsort.llm.decontaminate import match_benchmark
from shelfsort.llm.fingerprints import fingerprint, likeness
from shelfsort.llm.language import fit_languages, identify_languages
from shelfsort.llm.neighbours import in_id_ranges
from shelfsort.llm.packing import pack_documents
from shelfsort.llm.repeats import remove_repeats
from shelfsort.llm.secret_scan import ALPHABET, fit_randomness, redacted, secret_spans, span_list
from shelfsort.llm.token_counts import count_tokens
from shelfsort.llm.toxicity import EXACT, MISSPELLED, NONE, LexiconAutomaton, fit_toxicity, learn_terms, score_toxicity
from shelfsort.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, page_links
from shelfsort.operators.components import connected_components

ODD = [None, "", " ", "one", "?!", "Ünï çödé 漢字 '’s  x", "a" * 3000, "it's\n\n 12 <|endoftext|> we'll", "one", "one"]
SCHEMA = "doc_id long, text string, tokens int"  # with a column that operators also use


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(400)]
    made = [" ".join(pick.choices(words, k=pick.randint(5, 150))) for _ in range(60)]
    for base in made[:12]:  # near copies, each a little further from the first
        for _ in range(4):
            parts = base.split(" ")
            parts[pick.randrange(len(parts))] = "changed"
            made.append(base := " ".join(parts))
    return [*ODD, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_and_packed_sequences_match_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    ids = [e.ids for e in Tokenizer.from_file(vocabulary()).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary()).collect()} == {i: len(x) for i, x in enumerate(ids)}
    pieces = pack_documents(docs, vocabulary(), 64).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, b"")) // 4 and p.length * 4 == len(p.ids)
        found[p.doc_id] += bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: b"".join(t.to_bytes(4, "little") for t in [*x, 0]) for i, x in enumerate(ids)}
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


@pytest.mark.parametrize(("block", "few"), [(1000, 32), (2, 1)])
def test_similar_groups_match_brute_force(docs, texts, monkeypatch, block, few):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(jaccard_join, "FEW", few)
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for w in words]
    group, links = list(range(len(sets))), Counter()
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = jaccard_join.similar_groups(docs, words=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {
        i: (len(s), group[i], links[i]) for i, s in enumerate(sets)}


def test_links_of_repeated_and_null_ids(spark):
    base = [[f"w{k}x{n}" for n in range(40)] for k in range(6)]
    rows = [(i, " ".join(words)) for i, words in zip([1, 1, 1, None, None, None], base, strict=True)]
    rows += [(i, " ".join([*words[:-1], "changed"])) for i, words in zip([2, 2, 3, None, None, 4], base, strict=True)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == 12 and {r.n_links for r in found} == {1}


def test_repeated_strings_are_removed_byte_by_byte(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 40] for d in data for k in range(len(d) - 39))
    want = {}
    for i, d in enumerate(data):
        gone = {j for k in range(len(d) - 39) if seen[d[k:k + 40]] > 1 for j in range(k, k + 40)}
        want[i] = bytes(b for j, b in enumerate(d) if j not in gone)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, 40).collect()} == want


def test_benchmark_windows_and_their_offsets(spark):
    item = "Alpha beta, GAMMA delta"
    docs = spark.createDataFrame([(1, "x é alpha... BETA gamma! y", 0), (2, "alpha beta", 0), (3, None, 0), (4, "go", 0)], SCHEMA)
    items = spark.createDataFrame([(7, item), (7, item), (8, "go"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in match_benchmark(docs, items, window=3).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"], tuple(found[1].spans[0])) == (6, 3, ["7"], (4, 23))
    assert [found[k].n_hit for k in (2, 3, 4)] == [0, 0, 1]


def test_next_document_and_fingerprints(docs, texts):
    rows, order = in_id_ranges(docs)
    rows = rows.withColumn("next", F.lead("text").over(order)).where(~F.col("copied"))
    assert {r.doc_id: r.next for r in rows.collect()} == {i: texts[(i + 1) % len(texts)] or "" for i in range(len(texts))}
    one = " ".join(f"w{k}" for k in range(60))
    other = " ".join([*(f"v{k}" for k in range(30)), *(f"w{k}" for k in range(20, 32))])  # 12 shared words
    made = docs.limit(1).select(*(fingerprint(F.lit(t)).alias(n) for n, t in (("a", one), ("b", other), ("c", ""))))
    near = made.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a")), likeness(F.col("a"), F.col("c"))).first()
    assert 0 < near[0] < 1 and near[1] == 1 and near[2] == 0


def test_secrets_and_redaction(spark):
    pick = random.Random(1)
    parts = ["orders", "by", "region", "total", "sales", "index", "value", "report", "2023", "2024", "customer", "name"]
    strings = [("".join(pick.choices(ALPHABET[:62], k=30)), True) for _ in range(400)]
    strings += [("_".join(pick.choices(parts, k=4)), False) for _ in range(400)]
    ratios = fit_randomness(spark.createDataFrame(strings, "string string, is_random boolean"))
    text = 'é password="abcdef1" token=abc kQ7xZ2pL9vB4nT8wR3 orders_by_region_2024 x'
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").withColumn("s", secret_spans(F.col("text"), ratios))
    found = rows.select(span_list(F.col("s")), redacted(F.col("text"), F.col("s"))).collect()
    assert found[0][0] == "assign:2:19,random:31:49"
    assert found[0][1] == 'é [secret]" token=abc [secret] orders_by_region_2024 x'
    assert [tuple(r) for r in found[1:]] == [("", None), ("", "")]


def test_language_and_toxicity_on_held_out_rows(spark):
    pick = random.Random(2)
    speech = {"aa": ["kalo", "mira", "sotu", "lake"], "bb": ["schwer", "durch", "nicht", "pfund"]}
    rows = []
    for k in range(400):
        lang, toxic = pick.choice(["aa", "bb"]), int(pick.random() < 0.3)
        words = pick.choices(speech[lang], k=30) + [pick.choice(["blorgface", "snarfhead"])] * toxic
        pick.shuffle(words)
        rows.append((k, " ".join(words), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "123", None, None), (902, "mira blorgfcae sotu", None, None),
                                 (903, 'she said "blorgface" to quote him', None, None)], table.schema)
    tested = table.where("doc_id >= 300").union(odd)
    known = {r.doc_id: r for r in identify_languages(tested, fit_languages(table.where("doc_id < 300"))).collect()}
    assert all(known[k].lang_pred == rows[k][2] for k in range(300, 400))
    assert known[900].lang_pred == known[901].lang_pred == "und" and not known[900].accepted
    model = fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = {r.doc_id: r.score for r in score_toxicity(tested, model).collect()}
    assert all((scored[k] >= 0.7) == bool(rows[k][3]) for k in range(300, 400))
    assert scored[902] >= 0.7 > scored[903] and scored[900] < 0.7


def test_a_language_that_was_not_learned_is_rejected(spark):
    pick = random.Random(4)
    # Made-up speech; the third one shares some letter pairs with the others.
    speech = {"aa": ["kalo", "mira", "sotu", "lake", "tomi"], "bb": ["schwer", "durch", "nicht", "pfund", "wald"],
              "cc": ["quello", "miglio", "zucca", "durante", "perche"]}
    rows = [(k, " ".join(pick.choices(speech[lang], k=30)), lang) for k, lang in enumerate(pick.choices(list(speech), k=300))]
    rows += [(k, rows[0][1], rows[0][2]) for k in range(300, 320)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for out in speech:
        model = fit_languages(table.where((F.col("lang") != out) & (F.col("doc_id") % 2 == 0)))
        found = {r.doc_id: r.accepted for r in identify_languages(table, model).collect()}
        assert not any(found[k] for k, _, lang in rows if lang == out)
        assert sum(found[k] for k, _, lang in rows if lang != out) >= 0.95 * sum(lang != out for *_, lang in rows)
    single = fit_languages(table.where("doc_id = 0"))
    assert identify_languages(table.where("doc_id = 0"), single).first().accepted


def test_misspelled_forms_of_a_stem():
    # Made-up insults in several forms, so that the lexicon holds their stem.
    forms = ["blorgface", "blorgfaced", "blorgfaces", "blorgfacing"]
    toxic = [f"kalo{k} {forms[k % 4]} mira{k}" for k in range(80)]
    terms = learn_terms(toxic, [f"kalo{k} sotu mira{k}" for k in range(80)])
    assert any(term.endswith("*") for term in terms)
    automaton = LexiconAutomaton(terms)
    found = {word: automaton.match(word) for word in ("blorgfacing", "blrogfaces", "blogfaced", "blorgfacign", "blogrfaceless", "blond", "sotu")}
    assert found == {"blorgfacing": EXACT, "blrogfaces": MISSPELLED, "blogfaced": MISSPELLED, "blorgfacign": EXACT,
                     "blogrfaceless": MISSPELLED, "blond": NONE, "sotu": NONE}
    short = LexiconAutomaton(["idiot*"])
    assert [short.match(w) for w in ("idiotic", "idoitic", "idiom")] == [EXACT, MISSPELLED, NONE]


def test_url_rules_and_decisions_of_aliases(spark):
    rules = [UrlRule("com", "/", ALLOW), UrlRule("bad.com", "/x/", BLOCK), UrlRule("net", "/", BLOCK)]
    pages = spark.createDataFrame([(1, "http://A.bad.com/x/1?q"), (2, "http://o.org/1"), (3, "http://o.org/2"), (4, None), (5, "http://o.org/3")],
                                  "page_id long, url string")
    links = spark.createDataFrame([("http://o.org/1", "http://z.net/"), ("http://o.org/2", "http://z.net/b"),
                                   ("http://z.net/b", "http://good.com/"), (None, "http://o.org/3")], "src string, dst string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, links, rules).collect()}
    assert found == {1: ("a.bad.com", "bad.com/x/", BLOCK), 2: ("o.org", None, BLOCK), 3: ("o.org", None, ALLOW),
                     4: ("", None, ALLOW), 5: ("o.org", None, ALLOW)}


def test_aliases_come_from_the_pages_alone(spark):
    # Made-up pages; only their own markup and queries link them.
    url, tags = "http://o.org/a/b/c?q=1#f", '<link rel="canonical" href="{}">'
    targets = {"../x/./y?z": "http://o.org/a/x/y?z", "/r/..": "http://o.org/", "d": "http://o.org/a/b/d", "?p": "http://o.org/a/b/c?p",
               "//n.net/k": "http://n.net/k", "https://m.org/": "https://m.org/", "../../../../up": "http://o.org/up"}
    pages = [(k, url, tags.format(t)) for k, t in enumerate(targets)]
    pages += [(20, "http://p.org", '<base href="/s/"><meta http-equiv="refresh" content="0; url=t">'), (7, "http://q.org/7", ""),
              (21, "http://p.org/1", tags.format("mailto:x")), (22, None, None), (23, "http://p.org/2", None)]
    found = {tuple(r) for r in page_links(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {(url, t) for t in targets.values()} | {(url, "http://o.org/a/b/c"), ("http://p.org", "http://p.org/s/t")}
    want |= {("http://o.org/a/x/y?z", "http://o.org/a/x/y"), ("http://o.org/a/b/c?p", "http://o.org/a/b/c")}
    assert {(src, dst) for src, dst in found if src != dst} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (count_tokens(empty, vocabulary()), pack_documents(empty, vocabulary()), jaccard_join.similar_groups(empty),
                   remove_repeats(empty), match_benchmark(empty, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
    assert in_id_ranges(empty)[0].count() == 0


def test_copies_do_not_draw_other_texts_into_a_family(spark, monkeypatch):
    """A shingle of many equal texts is as rare as one of a single text (the texts are made up)."""
    texts = ["a b c"] * 40 + ["b c d"] * 40 + ["a b c d"]
    possible, components = [], jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: possible.append(links.count()) or components(links))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs, words=3, percent=80).collect()}
    assert possible == [0, 0]
    assert found == {k: 0 if k < 40 else 40 if k < 80 else 80 for k in range(81)}


def test_packed_pieces_are_handed_on_in_small_batches():
    lengths = np.full(3000, 1000)
    batches, _ = packing._pieces([(pa.array(range(3000)), np.ones(3_000_000, np.uint32), lengths)], 1024, 0)
    sizes = [batch.column("ids").nbytes for batch in batches]
    assert max(sizes) < 1_200_000 and sum(sizes) >= 4 * lengths.sum()
