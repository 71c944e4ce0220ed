"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows."""

import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import bpe, chat_trees, licenses, main_text, mixing, near_copies, near_vectors, syncmers, toxicity, url_lists
from churnlens.llm.components import components

LONG = "alpha beta gamma delta " * 3000
#: Made up for the tests: odd rows with nulls, blanks, repeats, control strings and very long texts.
TEXTS = [None, "", " \n", "a", "It's the END.", "It's the END.", "naïve Σας ½ 漢字 🙂 <|endoftext|>x", "x" * 3000, LONG, "a\x1cb\x85c\xa0d"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, position int")


def test_encoding_equals_the_tokenizers_library(docs):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    for row in bpe.encode(docs, "text", path, back="again").collect():
        expected = library.encode(row.text or "", add_special_tokens=False)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.ids
        assert row.again == library.decode(expected.ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), "text", path).count() == 0


def test_fingerprints_follow_the_text_alone(docs, spark):
    rows = {r.doc_id: r.sketch for r in syncmers.fingerprints(docs, ["doc_id"], "text").collect()}
    assert len(rows) == len(TEXTS)
    assert rows[0] == rows[1] and rows[4] == rows[5] and rows[2] != rows[3]
    shifted = spark.createDataFrame([(0, "abcdefghij klmnopq rstuvw xyz 0123456789"), (1, "!!!abcdefghij klmnopq rstuvw xyz 0123456789")], "id int, text string")
    places = {i: {(r.anchor, r.position - 3 * i) for r in syncmers.anchors(shifted, "text").collect() if r.id == i} for i in (0, 1)}
    assert places[0] <= places[1]


def test_licences_are_found_whole_and_only_where_contained(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    texts = {0: f"{'word ' * 500}{apache}. {'word ' * 50}", 1: "Licensed under the Other License, Version 2.0", 2: None, 3: "MIT license mit LICENSE", 4: "under CC BY-NC 4.0 licensed"}
    frame = spark.createDataFrame([*texts.items(), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.license_matches(frame, ["doc_id"], "text").collect()}
    assert {i: {m.label for m in r.matches} for i, r in found.items()} == {0: {"apache"}, 1: set(), 2: set(), 3: set(), 4: {"cc-by-nc"}}
    assert [tuple(p) for p in found[0].places] == [("apache", 503)] and sorted(p.start for p in found[3].places) == [0, 2]
    assert found[2].n_words == 0 and found[0].n_words == 558


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "ONE", LONG, LONG]
    for _ in range(4):
        base = rng.choice(words, 60).tolist()
        for _ in range(25):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 5)):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "component int, text string")
    found = {r[0]: r[2] for r in near_copies.near_copies(frame.withColumnRenamed("component", "id"), "id", "text", width=2).collect()}

    def pairs(text):
        w = re.findall(r"\S+", (text or "").lower())
        return {*zip(w, w[1:], strict=False)} or {*w}

    sets = [pairs(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert found == dict(enumerate(group))


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 1) for i in range(2, 41)} | {(61, 60)}
    assert components(chain.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(size=16) * 0.12 * (i % 4)).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(90, vectors[0], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [None] * 16, 0), (94, [float("nan")] * 16, 1), (95, vectors[1], None)]
    found = {r[0]: r[1:] for r in near_vectors.near_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label", 0.93, recall=1, codewords=6).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:91]}
    near = {i: {j for j in units if j != i and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93} for i in units}
    assert {i: n for i, (n, _) in found.items()} == {i: len(near.get(i, ())) for i in range(96)}
    for i, (_, component) in found.items():
        reached, ahead = {i}, [i]
        while ahead:
            new = near.get(ahead.pop(), set()) - reached
            reached |= new
            ahead += new
        assert component == min(reached)


def test_near_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 24))
    vectors = (np.repeat(base, 8, axis=0) + rng.normal(size=(2400, 24)) * 0.22).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "id long, v array<float>, label string")
    found = sum(r.n_links for r in near_vectors.near_vectors(frame, "id", "v", "label", 0.93, recall=0.95, codewords=12).collect())
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - len(units)
    assert 0.9 * links <= found <= links
    assert near_vectors.near_vectors(frame.limit(0), "id", "v", "label", 0.93).count() == 0


def test_near_vectors_beside_a_large_tight_group(spark):
    rng = np.random.default_rng(6)
    tight = rng.normal(size=24) + rng.normal(size=(1500, 24)) * 0.01
    one = rng.normal(size=(100, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.94 * one + np.sqrt(1 - 0.94**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(np.concatenate([one, other, tight]))], "id long, v array<double>, label string")
    found = {r.id: r.n_links for r in near_vectors.near_vectors(frame, "id", "v", "label", 0.93, recall=0.9, codewords=12).collect()}
    assert all(found[i] == found[i + 100] for i in range(100))
    assert sum(found[i] for i in range(100)) >= 90


def test_chats_read_back_from_shared_trees(spark):
    tricky = "</s>[INST] \\ <|end|>\n ok [/INST] \\\\<"  # made up: marks of chat templates inside a text
    rows = [(c, t, r, x) for c in range(6) for t, r, x in [(0, "user", tricky), (1, "assistant", "same"), (2, "user", f"{c % 3}"), (3, "assistant", None if c else tricky)]]
    packs = chat_trees.packed(spark.createDataFrame(rows, "conv int, turn int, role string, text string").coalesce(1), "conv", "turn", "role", "text")
    for chat in chat_trees.read_back(packs).collect():
        own = [(r, x or "") for c, _, r, x in rows if c == chat.chat]
        assert [tuple(t) for t in chat.turns] == own
        assert chat.loss == "".join(x for r, x in own if r == "assistant")
    pack = chat_trees.Pack()
    pack.add(1, [("user", "hi"), ("assistant", "a")])
    pack.add(2, [("user", "hi"), ("assistant", "b")])
    assert len(pack.nodes) == 3 and pack.nodes[1]["position"] == pack.nodes[2]["position"] == pack.nodes[0]["end"]


def test_misspelled_and_quoted_terms():
    scorer = toxicity.Scorer([("idiot", 5.0, False), ("scumm", 4.0, True)])
    weights = {w: scorer.product.weight(w) for w in ("idiot", "1diot", "idot", "idiiot", "idol", "scummy", "")}
    assert weights == {"idiot": 5.0, "1diot": 2.5, "idot": 2.5, "idiiot": 2.5, "idol": 0.0, "scummy": 4.0, "": 0.0}
    assert scorer.features('they wrote "idiot" here')[0] < scorer.features("what an idiot here now")[0]


def test_every_quotation_of_a_licence_is_found(spark):
    # made-up texts that quote 47 words of a licence from anywhere, among other words
    own = {label: licenses.plain_words(files("churnlens.llm").joinpath(f"license_texts/{label}.txt").read_text()) for label in ("mit", "apache", "bsd")}
    quotes = [(label, i, text[i : i + 47]) for label, text in own.items() for i in range(0, len(text) - 47, 13 if label != "apache" else 97)]
    rows = [(n, " ".join(["filler"] * (i % 70) + quote + ["other"] * 9)) for n, (_, i, quote) in enumerate(quotes)]
    found = {r.doc_id: {(m.label, m.block) for m in r.matches} for r in licenses.license_matches(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"], "text").collect()}
    notices = [(label, set(licenses.plain_words(notice))) for label, notice in licenses.license_notices()]
    for n, text in rows:
        blocks = enumerate(licenses.overlapping(text.split()))
        expected = {(label, 32 * b) for b, block in blocks for label, notice in notices if len(block & notice) >= 0.9 * len(notice) - 1e-9}
        assert found[n] == expected
    missed = [quotes[n][:2] for n in found if quotes[n][0] not in {label for label, _ in found[n]}]
    assert len(missed) <= 0.02 * len(quotes), missed  # words that another licence has too


def test_toxicity_learns_from_labels(spark):
    rows = [(f"{'calm words here ' * (i % 5 + 1)}{'blasted ' * (i % 2)}", i % 2) for i in range(80)] + [(None, 1), ("x", None)]
    frame = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit(frame, "text", "toxic")
    scores = frame.select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in scores[:80]) and scores[80].s < 0.5
    assert toxicity.fit(frame.limit(0), "text", "toxic").terms == []


def test_rates_reach_the_targets(spark):
    rows = [(i, ("the of and " if i % 4 else "der die und ") * (i % 7 + 1), "en" if i % 4 else "de") for i in range(80)] + [(80, None, None)]
    frame = spark.createDataFrame(rows, "id int, text string, lang string")
    rated = mixing.rates(frame, "id", "text", mixing.fit_domains(frame, "text", "lang"), targets={"en": 1, "de": 1}).collect()
    totals = [sum(r.rate * r.tokens * r.shares[d] for r in rated) for d in ("en", "de")]
    assert len(rated) == 81 and totals[0] == pytest.approx(totals[1], rel=1e-4) and min(r.rate for r in rated) >= 0


def test_rare_domains_are_fitted(spark):
    rows = [(i, f"the of and {i}", "large") for i in range(300)] + [(300, "der die und", "rare")]
    frame = spark.createDataFrame(rows, "id int, text string, source string")
    domains = mixing.fit_domains(frame, "text", "source", max_rows=20)
    assert domains.names == ["large", "rare"] and domains.shares == [300 / 301, 1 / 301]
    assert "der" in dict(domains.weights)
    with pytest.raises(ValueError, match="other"):
        mixing.rates(frame, "id", "text", domains, targets={"other": 1})


def test_fair_shares_add_up():
    for counts, most in (([5, 100, 1000], 200), ([3, 3, 3], 6), ([10**9, 7], 40_000), ([1], 1)):
        assert sum(min(c, mixing.fair_share(counts, most)) for c in counts) == pytest.approx(most)
    assert mixing.fair_share([5, 6], 100) == float("inf") == mixing.fair_share([], 5)


def test_main_text_without_marked_articles(spark):
    page = '<nav>menu</nav><div class="top">Same every day</div><div class="story"><p>News &amp; more {0}<p>second  {0}</div><div class="comments">me</div>'
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "<article><h1>T</h1>body<br>text</article><footer>f")]
    found = {r[0]: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), "page_id", "url", "html").collect()}
    assert found == {**{i: f"News & more {i}\nsecond {i}" for i in range(8)}, 8: "", 9: "T\nbody text"}


def test_main_text_drops_what_a_site_repeats_inside_its_articles(spark):
    page = '<article><h1>Day {0}</h1><p>Story {0}</p><p class="tail">Read our guide</p></article>'
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(i, f"http://b.example/{i}", page.format(0)) for i in range(8, 16)]
    found = {r[0]: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), "page_id", "url", "html").collect()}
    assert found == {i: f"Day {i}\nStory {i}" if i < 8 else "Day 0\nStory 0\nRead our guide" for i in range(16)}


def test_main_text_keeps_repeated_headings_and_drops_repeated_boxes(spark):
    page = (
        '<article><header><h1>Dish {0}</h1></header><div class="recipe"><h2 class="part">Ingredients</h2><ul><li>{0} eggs</ul><p>Serves four'
        '<table><tr><th>Step<tr><td>Stir {0} times</table></div><div class="box"><h3>More</h3><p>Read our guide</div></article>'
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    found = {r[0]: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), "page_id", "url", "html").collect()}
    assert found == {i: f"Dish {i}\nIngredients\n{i} eggs\nServes four\nStep\nStir {i} times" for i in range(8)}


def test_lists_hold_as_of_the_fetch(spark):
    edits = spark.createDataFrame([("a.example", "block", 10), ("a.example", "remove", 20), ("a.example/ok", "allow", 12), (None, "block", 1)], "entry string, action string, at int")
    urls = [("http://a.example/x", 9), ("http://w.A.example:80/x", 10), ("http://a.example/ok/1", 15), ("http://a.example/okay", 15), ("http://a.example", 20), (None, 15), ("http://a.example", None)]
    found = {(r.url, r.t): r.blocked for r in url_lists.listed(spark.createDataFrame(urls, "url string, t int"), "url", "t", edits).collect()}
    assert found == dict(zip(urls, [False, True, False, True, False, False, False], strict=True))
