"""Main text, language, test items, mixing and sharding."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from postwave.llm import language_id, mixing, sharding
from postwave.llm.decontamination import Decontamination, build_index, match_texts
from postwave.llm.main_text import extract_main_text, main_text

# Made-up sentences of three small languages.
WORDS = {"en": "the house is near a green river and we walk there", "de": "das haus steht am grünen fluss und wir gehen dorthin",
         "fr": "la maison est près de la rivière où nous marchons"}


def sentence(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_main_text_of_a_page(spark):
    page = """<html><head><title>t</title><script>var t="</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <div class="cookie-notice">We use cookies, all, the, time</div><nav><a href=1>One</a></nav>
    <div id=wrap><div class=post><h2>Title &amp; more</h2><div><p>One, two,\n three <b>bold<br>text with enough words to count.<p>Short.</div>
    <div><p>Another part, of the article.</p></div><ul><li>item one<li>item two</ul></div>
    <section id="comments"><article><p>Great, really, great, post, thanks, a lot, to, you</p></article></section></div>
    <footer>&copy; us</footer></body></html>"""
    want = "Title & more\nOne, two, three bold text with enough words to count.\nShort.\nAnother part, of the article.\nitem one\nitem two"
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "only <i>text</i>", "x")], "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: want, 2: "", 3: "", 4: "only text"}
    assert main_text("<p>" * 20_000 + "deep") == "deep"
    assert len(main_text("<article><p>" + "long, text " * 100_000 + "</article>")) == 1_099_999


def test_article_text_in_unusual_places():
    prose = "The river rises in the hills, crosses three valleys, and reaches the sea after a slow course of many miles."
    form = f"<body><form id=aspnet><nav><a href=1>Home</a></nav><h1>River</h1><p>{prose}</p><p>{prose}</p><input name=x></form></body>"
    assert main_text(form) == f"River\n{prose}\n{prose}"
    signup = f"<body><div><h1>River</h1><p>{prose}</p><form>Your address <input name=x></form></div></body>"
    assert main_text(signup) == f"River\n{prose}"
    links = "".join(f"<li><a href={i}>Source number {i}</a></li>" for i in range(5))
    listed = main_text(f"<body><article><h1>River</h1><p>{prose}</p><h2>References</h2><ul>{links}</ul></article></body>")
    assert listed.split("\n") == ["River", prose, "References", *[f"Source number {i}" for i in range(5)]]
    section = f"<body><article><p>{prose}</p><section class=social-history><p>{prose}</p></section><div class='post-comments'><p>{prose}</p></div></article></body>"
    assert main_text(section) == f"{prose}\n{prose}"


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 10)]
    odd = [(100, None, None), (101, "12 !?", None), (102, "ξένη γλώσσα " * 20, None)]
    docs = spark.createDataFrame(new + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in new)
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"
    assert {r["doc_id"] for r in language_id.keep_identified(docs, model).collect()} == {i for i, _, _ in new}


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(7)
    langs = ["en"] * 3000 + ["de"] * 12 + ["fr"]
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(langs)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_texts=60)
    docs = spark.createDataFrame([(lang, sentence(rng, lang)) for lang in WORDS], "doc_id string, text string")
    assert all(r["lang_pred"] == r["doc_id"] for r in language_id.identify(docs, model).collect())
    assert language_id.keep_identified(docs, model).count() == 3


def test_emoji_are_no_letters():
    table = language_id.letter_table()
    key, row = language_id.grams(["\U0001F600\U0001F680", "so \U0001F600 good", "so good", "\U00010330"], table)
    assert not key[row == 0].any()
    assert key[row == 1].tolist() == key[row == 2].tolist()
    assert key[row == 3].tolist() == [0xFFFF]


def test_test_items_are_found_inside_texts(spark):
    rng = random.Random(2)
    word = [f"w{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choices(word, k=n))

    items = [(i, text(60), "blue answer" if i % 2 else None) for i in range(40)] + [(90, None, None), (91, "", None)]
    docs = [(i, f"{text(200)} {items[i][1].upper()} {items[i][2] or ''} {text(90)}") for i in range(40)]
    docs += [(i, text(300)) for i in range(100, 140)] + [(200, None), (201, ""), (202, items[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    search = Decontamination(spark.createDataFrame(items, "item_id long, text string, answer string"), answer="answer")
    # Item 1 asks for an answer that document 202 lacks.
    assert {(r["doc_id"], r["item_id"]) for r in search.matches(table).collect()} == {(i, i) for i in range(40)}
    assert {r["doc_id"] for r in search.clean(table).collect()} == {*range(100, 140), 200, 201, 202}
    nothing = Decontamination(spark.createDataFrame([], "item_id long, text string"))
    assert nothing.matches(table).count() == 0 and nothing.clean(table).count() == len(docs)


def test_short_test_items_are_found_inside_texts(spark):
    items = spark.createDataFrame([(1, "capital of Mali?"), (2, "who discovered radium first")], "item_id long, text string")
    rest = " ".join(f"w{i}" for i in range(70))
    docs = [(1, f"{rest} Capital of Mali {rest}"), (2, f"{rest} who discovered radium first {rest}"), (3, f"{rest} Mali of capital {rest}"), (4, "capital of Mali")]
    found = Decontamination(items).matches(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2), (4, 1)}


def test_texts_that_share_a_few_words_with_an_item_hold_none():
    rng = random.Random(8)
    items = [" ".join(rng.choices([f"w{k}" for k in range(900)], k=60)) for _ in range(200)]
    index = build_index(pa.array(items), pa.array([None] * 200, pa.string()))
    # Words of items that share a coarse block but no fine one; one text at a time, so that nothing is left.
    for i in range(195):
        text = " ".join(word for item in items[i : i + 5] for word in rng.sample(item.split(), k=8))
        assert match_texts(index, pa.array([text]), 0.6, 0.5, 0.5) == []


def test_rates_meet_the_target_shares(spark):
    rng = random.Random(4)
    docs = [(i, sentence(rng, "en" if i % 4 else "de", 60)) for i in range(400)] + [(900, None), (901, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "en" if i % 4 else "de") for i in range(200)] + [(5, None)], "doc_id long, domain string")
    mixture, rates = mixing.fit_mixture(table, mixing.learn_domains(table, labels), {"en": 0.5, "de": 0.5})
    rows = rates.collect()
    assert len(rows) == len(docs)
    tokens = [sum(r["rate"] * r["n_tokens"] * r["shares"][k] for r in rows) for k in range(2)]
    assert tokens[0] == pytest.approx(tokens[1], rel=0.01)
    used = Counter(r["doc_id"] for r in mixture.sample(table).collect())
    assert all(used[r["doc_id"]] == r["copies"] for r in rows)


def test_a_kept_domain_loses_nothing_where_others_are_scarce(spark):
    rng = random.Random(6)
    langs = ["fr" if i % 100 == 0 else "de" if i % 5 == 0 else "en" for i in range(600)]
    table = spark.createDataFrame([(i, sentence(rng, lang, 60)) for i, lang in enumerate(langs)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(langs)), "doc_id long, domain string")
    weights = {"en": 0.8, "de": 0.1, "fr": 0.1}
    rows = mixing.fit_mixture(table, mixing.learn_domains(table, labels), weights, keep="en")[1].collect()
    rate = {lang: [r["rate"] for r in rows if langs[r["doc_id"]] == lang] for lang in weights}
    assert min(rate["en"]) >= 1 and max(rate["en"]) < 1.1
    assert sum(rate["de"]) == pytest.approx(len(rate["en"]) / 8, rel=0.05)
    assert rate["fr"] == pytest.approx([1] * 6, abs=0.05)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(5)
    texts = ["a" * int(rng.paretovariate(1.2) * 20) + str(i % 300) for i in range(900)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.with_slots(sharding.shard_of_texts(docs, 4)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert len({(r["text"] or "", r["shard"]) for r in rows}) == len({t or "" for t in texts})
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len(r["text"] or "") + 1
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values())
    for k in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert sharding.with_slots(sharding.shard_of_texts(docs.where("false"), 4)).count() == 0
