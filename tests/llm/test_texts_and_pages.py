"""Classifiers by held-out accuracy, archives by round trip, secrets and page texts by hand-made cases."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwise.llm import training
from cartwise.llm.jobs import with_domains
from cartwise.llm.languages import identify_languages
from cartwise.llm.mixing import memberships, mix_domains
from cartwise.llm.mixing import train as train_domains
from cartwise.llm.page_text import equivalence_classes, extract_page_texts
from cartwise.llm.secrets import find_secrets, mask_secrets, span_text
from cartwise.llm.toxicity import score_toxicity
from cartwise.llm.web_archive import archive_pages

RANDOM = np.random.default_rng(5)
SCHEMA = "doc_id long, text string, lang string"


def documents():
    """Texts made up for these tests: two invented languages, and an insult in every third text."""
    rows = []
    for i in range(360):
        syllables = ["ka", "to", "mi", "ru"] if i % 2 else ["sch", "ein", "ber", "ung"]
        words = ["".join(RANDOM.choice(syllables, 3)) for _ in range(40)]
        if i % 3 == 0:
            words[RANDOM.integers(40)] = "rotter"
        rows.append((i, " ".join(words), "xa" if i % 2 else "xb"))
    return rows


ODD = [(900, None, None), (901, "", "xa"), (902, "12 34", None), (None, "kato", None)]


def test_toxicity_on_texts_held_out(spark):
    docs = spark.createDataFrame(documents() + ODD, SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) toxic").where("doc_id < 900")
    scores = score_toxicity(docs, labels, learn_from=F.col("doc_id") % 5 != 0).collect()
    assert len(scores) == 364 and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.9
    assert score_toxicity(docs, labels.where("false")).count() == 364


def test_languages_on_texts_held_out(spark):
    docs = spark.createDataFrame(documents() + ODD, SCHEMA)
    found = {r.doc_id: r for r in identify_languages(docs, learn_from=F.col("doc_id") % 4 < 2).collect()}
    assert np.mean([found[i].lang_pred == ("xa" if i % 2 else "xb") for i in range(360) if i % 4 >= 2]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3


def test_rates_bring_domains_to_their_weights(spark):
    rows = [row for row in documents() if row[0] % 2 or row[0] % 8 == 0]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labelled = docs.select("text", F.col("lang").alias("domain"))
    mixed = mix_domains(docs, labelled, weights={"xa": 0.5, "xb": 0.5})
    totals = {r.lang: r.t for r in mixed.where("doc_id < 900").groupBy("lang").agg(F.sum(F.expr("n_tokens * rate")).alias("t")).collect()}
    assert mixed.count() == len(rows) + 4
    assert abs(totals["xa"] / totals["xb"] - 1) < 0.1


def test_archives_round_trip(spark):
    same = "<p>same</p>" * 20
    pages = [(5, "u", same), (2, "v w", same), (9, None, same), (3, "u", "x"), (4, "u", "x"), (6, "u", None), (None, "u", same)]
    pages += [(7, "u", "é\r\n\r\nWARC/1.1\r\n" * 30)]
    got = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == len(pages)
    for row in got:
        payload = next(html or "" for page_id, _, html in pages if page_id == row.page_id).encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if row.page_id in (5, 9, None) else ("response", None))


def test_one_of_equal_rows_is_archived_in_full(spark):
    same, other = "<p>same</p>" * 20, "<p>other</p>" * 20
    rows = [(2, "b", same)] * 3 + [(2, "a", same)] * 2 + [(4, "a", same), (None, None, other), (None, None, other), (7, "c", "x"), (7, "c", "x")]
    got = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kinds = Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    assert kinds == {
        (2, "a", "response", None, 220): 1, (2, "a", "revisit", 2, 220): 1, (2, "b", "revisit", 2, 220): 3, (4, "a", "revisit", 2, 220): 1,
        (None, None, "response", None, 240): 1, (None, None, "revisit", None, 240): 1, (7, "c", "response", None, 1): 2,
    }


def test_secrets_are_linked_and_masked(spark):
    # Credentials made up for this test.
    key = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0dF3gh"
    texts = [f"é user=bob key: {key} x", f"{key} alone", "user=bob https://a.example.com", "secret=ab token: abcdef", None, "AKIA" + "A1" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {r.doc_id: r.s for r in find_secrets(docs).select("doc_id", span_text(F.col("spans")).alias("s")).collect()}
    assert found == {0: "login:2:10,key:16:51", 1: "", 2: "", 3: "assign:10:23", 4: "", 5: "access:0:20"}
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[0] == "é [secret] key: [secret] x" and masked[1] == texts[1] and masked[4] is None


def test_long_secrets_reach_from_start_to_end(spark):
    # Credentials made up for this test.
    token = "aB3d" * 225
    texts = [f"{token} -- user=bob", f"{token} user=bob https://a.example.com", f"{token}{' ' * 301}user=bob"]
    texts.append(f"{'x ' * 145}user={'z' * 35}{' ' * 300}{token}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in find_secrets(docs).select("doc_id", span_text(F.col("spans")).alias("s")).collect()}
    assert found == {0: "key:0:900,login:904:912", 1: "key:0:900,login:901:909,endpoint:910:931", 2: "", 3: "login:290:330,key:630:1530"}
    assert mask_secrets(docs).where("doc_id = 0").first().text == "[secret] -- [secret]"


def test_main_text_leaves_the_frame_out(spark):
    frame = "<nav>Home</nav><div>Welcome to our site</div><div class='ad'>Buy</div>%s<footer>Imprint</footer>"
    pages = [(i, "http://a.example/x", frame % f"<p>Story&nbsp;{i} &amp; <b>more</b><p>End {i}</p>") for i in range(6)]
    pages += [(10, "http://b.example/", frame % "<article><h1>T</h1><p>B<script>x('</p>')</script></p></article>"), (11, None, None)]
    got = {r.page_id: r.text for r in extract_page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i} & more\n\nEnd {i}" for i in range(6)}, 10: "T\n\nB", 11: ""}


def test_main_text_survives_wrappers_and_teasers(spark):
    story = "<h2 id='related'>Related work</h2><p>A long story of the day.</p>"
    text = "Related work\n\nA long story of the day."
    pages = {
        f"<div class='layout with-sidebar'><article>{story}</article></div>": text,
        f"<div class='sidebar'><article>{story}</article></div><aside><article>More</article></aside>": text,
        f"<article class='has-comments'>{story}<div class='comments'><article>Nice</article></div></article>": text,
        f"<form id='form1'><nav>Home</nav><div>{story}</div></form>": text,
        f"<form id='form1'><nav>Home</nav><main>{story}</main><p>Imprint</p></form>": text,
        f"<div>{story}</div><article class='card'>Teaser</article>": f"{text}\n\nTeaser",
        f"<div>{story}</div><form><p>Sign up</p></form><li class='ad'>Buy<p>End": f"{text}\n\nEnd",
    }
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in extract_page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(pages.values()))


def test_templates_come_from_most_of_the_different_pages(spark):
    frame = "<div>Welcome</div><article>%s<p>Share this</p></article><div class='more'>%s</div>"
    marked = [(i, "http://a.example/", frame % (f"<h1>Story {i}</h1>", "")) for i in range(9)] + [(9, "http://a.example/", None)]
    plain = "<div>Welcome</div><p>Story %d</p><div class='sport'><p>More sport</p></div>"
    pages = marked + [(20 + i, "http://b.example/", (plain if i < 6 else "<div>Welcome</div><p>Story %d</p>") % i) for i in range(18)]
    pages += [(50 + i, "http://b.example/", "") for i in range(2)] + [(60 + i, "http://c.example/", "<p>One story</p>") for i in range(6)]
    got = {r.page_id: r.text for r in extract_page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {i: f"Story {i}" for i in range(9)} | {20 + i: f"Story {i}" for i in range(18)} | {60 + i: "One story" for i in range(6)}
    assert got == want | {9: "", 50: "", 51: ""}


def test_tokens_of_the_same_pages_form_a_class(spark):
    pages = {token: set(RANDOM.choice(12, 7, replace=False).tolist()) for token in range(4)}
    pages |= {10 + token: found for token, found in pages.items()} | {20: {1, 2}, 21: set(range(12))}
    hashes = [int(x) for x in RANDOM.integers(-(2**63), 2**63 - 1, 12)]
    rows = [(host, hashes[page], token, 0) for host in ("a", "b") for token, found in pages.items() for page in found]
    got = equivalence_classes(spark.createDataFrame(rows, "host string, page long, token long, frame long")).collect()
    want = {}
    for token, found in pages.items():
        if len(found) >= 5:
            want.setdefault(frozenset(found), set()).add(token)
    assert sorted((r.host, r.pages, sorted(r.tokens)) for r in got) == sorted(
        (host, len(found), sorted(tokens)) for host in ("a", "b") for found, tokens in want.items()
    )


def test_articles_keep_the_headings_they_share(spark):
    recipe = "<nav>Home</nav><article><h1>Dish %d</h1><h2>Ingredients</h2><p>Flour %d</p><h2>Method</h2><p>Stir %d times.</p><p>Serve warm.</p></article>"
    rows = [(i, "http://cook.example/", recipe % (i, i, i)) for i in range(12)]
    got = {r.page_id: r.text for r in extract_page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Dish {i}\n\nIngredients\n\nFlour {i}\n\nMethod\n\nStir {i} times.\n\nServe warm." for i in range(12)}


def test_long_labelled_texts_are_learnt_from(spark):
    # Texts made up for this test: the insult stands anywhere in 35 kB of syllables.
    rows = []
    for i in range(80):
        words = ["".join(RANDOM.choice(["ka", "to", "mi", "ru"], 3)) for _ in range(5000)]
        words[:: 50 if i % 2 else 10_000] = ["rotter"] * len(words[:: 50 if i % 2 else 10_000]) if i % 2 else ["kato"]
        rows.append((i, " ".join(words), "xa" if i % 4 < 2 else "xb"))
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))


def hidden_words():
    """Texts made up for these tests: 70 kB of one word, told apart by another that stands in one place only."""
    before, after = ["kato"] * 1360, ["kato"] * 12_640
    for i in range(120):
        yield i, " ".join(before + [("rotter", "friend")[i % 2]] * 8 + after), "xa"
    for i in range(120, 140):
        yield i, ("rotter", "friend")[i % 2], "xa"


def test_every_word_of_labelled_texts_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(training, "SHARE_ROWS", 40)
    docs = spark.createDataFrame(list(hidden_words()), SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) toxic").where("doc_id < 120")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).where("doc_id >= 120").collect()}
    assert all((score >= 0.5) == (i % 2 == 0) for i, score in scores.items())


def test_every_word_of_labelled_domains_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(training, "SHARE_ROWS", 40)
    docs = spark.createDataFrame(list(hidden_words()), SCHEMA)
    weights, domains = train_domains(docs.where("doc_id < 120").selectExpr("text", "if(doc_id % 2 = 0, 'a', 'b') domain"))
    _, found = memberships(pa.array(["rotter", "friend"]), weights)
    assert domains == ["a", "b"] and found[0, 0] > 0.6 and found[1, 1] > 0.6


def test_one_very_long_text_is_judged_like_its_parts(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    whole = docs.where("doc_id % 2 = 1").selectExpr("1000L doc_id", "repeat(text, 100) text", "'xa' lang")
    found = identify_languages(docs.union(whole), learn_from=F.col("doc_id") < 300).where("doc_id = 1000").collect()
    assert {r.lang_pred for r in found} == {"xa"}


def test_labelled_documents_are_found_without_a_shuffle_of_texts(spark):
    docs = spark.createDataFrame([(1, "a b", "xa"), (2, "c d", "xb"), (3, "e f", None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 1), (4, 1)], "doc_id long, quality int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_domains(docs, labels)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.doc_id, r.domain) for r in found.collect()) == [(1, "xa"), (3, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
