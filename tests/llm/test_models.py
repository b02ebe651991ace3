"""Decontamination against brute force, and the learned models on held-out examples."""

import math
import random
import time
import zlib
from collections import Counter

import numpy as np

from streetcourt.llm import decontamination, html_text, language_model, quality
from tests.llm.conftest import invented_texts


def test_benchmark_words_match_brute_force(spark, documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    words = {i: decontamination.words_of(t) for i, t in texts.items()}
    join = lambda w: b" ".join(w).decode()
    items = [(1, join(words[0][3:20])), (10, join(words[5][:12]).upper()), (2, join(words[9][:4])), (3, "..."), (4, None), (None, join(words[11][1:3]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item_id, text in items:
        own = decontamination.words_of(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add("null" if item_id is None else str(item_id))
    for block_bytes in (10**6, 1):
        found = decontamination.benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()
        assert len(found) == len(texts)
        for row in found:
            own, hit, ids = words[row["doc_id"]], set(), set()
            for window, owners in windows.items():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids |= owners
            assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(ids))
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in found if not r["contaminated"]}


def test_decontamination_of_odd_rows(spark, documents, odd_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(odd_documents, nothing).count() == 11
    assert decontamination.benchmark_hits(odd_documents, nothing).where("n_words = 0").count() == 4
    assert decontamination.benchmark_hits(documents.limit(0), nothing).count() == 0


def test_quality_network_tells_signs_from_prose(spark, odd_documents):
    good = invented_texts(400, seed=8)
    bad = [" ".join(w + "###" for w in t.split()) for t in invented_texts(400, seed=9)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i, _ in rows] + [(3, None), (None, 1)], "doc_id long, quality int")
    network = quality.train(docs, labels)
    scores = quality.quality_scores(docs, network).where("held_out").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in scores)
    assert np.mean([r["predicted"] == (r["doc_id"] < 400) for r in scores]) > 0.97
    odd = quality.quality_scores(odd_documents, network).collect()
    assert len(odd) == 11 and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.keep_good(odd_documents, network).columns == odd_documents.columns
    assert quality.quality_scores(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_chunks_cover_every_byte():
    for size in (0, 1, 5, 1023, 1024, 1025, 5000):
        chunks = quality.chunks_of("x" * size)
        assert (chunks[:, : quality.STEP_BYTES] == ord("x")).sum() + (chunks[-1, quality.STEP_BYTES :] == ord("x")).sum() == size


def test_language_model_scores(documents, odd_documents):
    texts = {r["doc_id"]: language_model.tokens_of(r["text"]) for r in documents.collect()}
    fold = {i: zlib.crc32(str(i).encode()) % 10 for i in texts}
    counts = Counter(t for i, tokens in texts.items() if fold[i] for t in tokens)
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row in language_model.score_texts(documents).collect():
        tokens = texts[row["doc_id"]]
        assert row["held_out"] == (fold[row["doc_id"]] == 0) and row["train_tokens"] == sum(counts.values())
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.1) / whole) for t in tokens), rel_tol=1e-9)
        assert row["score"] < 0
    odd = language_model.score_texts(odd_documents).collect()
    assert len(odd) == 11 and all(math.isfinite(r["score"]) for r in odd)
    assert language_model.score_texts(documents.limit(0)).count() == 0


def test_word_order_helps_held_out_texts(spark):
    dice = random.Random(4)
    after = {f"w{i}": [f"w{dice.randrange(150)}" for _ in range(3)] for i in range(150)}
    texts = []
    for _ in range(400):  # made-up texts in which each word has three possible successors
        words = ["w0"]
        while len(words) < 80:
            words.append(dice.choice(after[words[-1]]))
        texts.append(" ".join(words))
    scored = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    held_out = [row for row in scored.collect() if row["held_out"]]
    assert held_out
    # the order leaves log10(3) of each word open, the words alone about log10(100)
    assert sum(r["score"] for r in held_out) > 0.5 * sum(r["base_score"] for r in held_out)


def test_pairs_of_rare_words_count(spark):
    dice = random.Random(6)
    after = [[dice.randrange(3000) for _ in range(2)] for _ in range(3000)]
    texts = []
    for _ in range(600):  # made-up texts of 3,000 words, most without a class of their own
        words = [dice.randrange(3000)]
        while len(words) < 100:
            words.append(dice.choice(after[words[-1]]))
        texts.append(" ".join(f"w{w}" for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    held_out = [row for row in scored.values() if row["held_out"]]
    # two successors leave log10(2) of each word open, the words alone about log10(2000)
    assert sum(r["score"] for r in held_out) > 0.4 * sum(r["base_score"] for r in held_out)
    for row in language_model.score_texts(docs, most_frequent=1200).collect():
        same = scored[row["doc_id"]]
        assert row["n_known"] == same["n_known"] and math.isclose(row["base_score"], same["base_score"], rel_tol=1e-9)
        assert math.isclose(row["score"], same["score"], rel_tol=0.02)


def test_pair_weights_come_from_all_pairs_of_a_large_corpus(documents, monkeypatch):
    fit, weights = language_model.fit_pair_weights, []

    def fit_as_if_large(texts, model, tokens, *counts):
        weights.extend(fit(texts, model, n, *counts) for n in (tokens, 30_000_000))
        return weights[0]

    monkeypatch.setattr(language_model, "fit_pair_weights", fit_as_if_large)
    language_model.score_texts(documents)
    assert weights[0].any() and (weights[0] == weights[1]).all()


def test_larger_corpora_get_more_classes():
    sizes = [language_model.own_classes(10**e) for e in range(3, 15)]
    assert language_model.own_classes(0) == 0 and sizes == sorted(set(sizes)) and sizes[-1] < 7000


def test_class_probabilities_add_up_to_one():
    dice = np.random.default_rng(2)
    total = dice.poisson(0.3, (40, 40)).astype(float)
    total[5] = 0
    tuning = np.floor(total * dice.random((40, 40)))
    assert np.allclose((10 ** language_model.class_log_probabilities(total, tuning)).sum(1), 1)


def _page(dice: random.Random, texts: list[str]) -> tuple[str, str]:
    """A web page made up for the test, and its article's text."""
    menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in dice.choice(texts).split()[:6])
    parts = [dice.choice(texts).split("\n")[0] for _ in range(5)]
    body = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p} &amp; <b>more</b>" for p in parts[1:])
    html = (
        f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul>{menu}</ul></nav>"
        f"<article>{body}</article><div class='comments'><p>{dice.choice(texts)}</p></div><footer>{parts[2]}</footer></body></html>"
    )
    return html, " ".join([parts[0], *(f"{p} & more" for p in parts[1:])])


def test_pages_may_leave_out_the_end_of_their_head():
    head = "<html><head><meta charset='utf-8'><title>t</title> <noscript><img src='a'>no</noscript>"
    article = (("html", "body", "article", "p"), "Some words")
    assert html_text.blocks_of(head + "<body><article><p>Some words") == [article]
    assert html_text.blocks_of(head + "</head><body><article><p>Some words") == [article]
    assert html_text.blocks_of("<head><noscript>no<body><p>Some words") == [(("body", "p"), "Some words")]
    for start in ("<p>", "<b>", "<br>", ""):
        assert [text for _, text in html_text.blocks_of(head + start + "Some words")] == ["Some words"]


def test_page_texts(spark):
    dice, texts = random.Random(3), invented_texts(80, seed=5)
    made = [_page(dice, texts) for _ in range(150)]
    rows = [(i, f"https://example.org/{i}", html) for i, (html, _) in enumerate(made)]
    pages = spark.createDataFrame([*rows, (900, None, None), (901, "u", " "), (901, "u", "<p>open <b")], "page_id long, url string, html string")
    labeller = html_text.train(pages)
    found = html_text.main_text(pages, labeller).collect()
    assert len(found) == len(rows) + 3
    right = sum(r["text"] == made[r["page_id"]][1] for r in found if r["page_id"] < 900)
    assert right / len(rows) > 0.95
    assert {r["text"] for r in found if r["page_id"] == 900} == {""}
    assert html_text.main_text(pages.limit(0), html_text.train(pages.limit(0))).count() == 0


def _made_up_page(dice, number):
    """A made-up page: menu, advert, article and footer, as plain markup."""
    sentence = lambda n: " ".join("".join(dice.choices("aeioulnrst", k=dice.randint(2, 9))) for _ in range(n)).capitalize() + "."
    menu = "".join(f"<li><a href=/{i}>{sentence(1)}</a></li>" for i in range(dice.randint(3, 7)))
    paragraphs = [sentence(dice.choice([3, 12, 40])) for _ in range(dice.randint(3, 12))]
    article = f"<h1>{sentence(4)}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    page = "<html><body><nav><ul>{}</ul></nav><div class=ad>{}</div><article>{}</article><footer>&copy; {}</footer></body></html>"
    return page.format(menu, sentence(3), article, sentence(5))


def test_articles_are_found_in_boxes_without_a_name(spark):
    dice = random.Random(12)
    pages = [_made_up_page(dice, i) for i in range(400)]
    labeller = html_text.BlockLabeller()
    labeller.fit([html_text.blocks_of(page) for page in pages[:200]])
    texts = {page: " ".join(t for names, t in html_text.blocks_of(page) if "article" in names) for page in pages[200:]}
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>")):
        boxed = [page.replace("<article>", start).replace("</article>", end) for page in texts]
        rows = spark.createDataFrame([(i, "", page) for i, page in enumerate(boxed)], "page_id long, url string, html string")
        found = {r["page_id"]: r["text"] for r in html_text.main_text(rows, labeller).collect()}
        assert sum(found[i] == text for i, text in enumerate(texts.values())) >= 0.95 * len(texts), start


def test_attributes_are_read_as_browsers_do():
    page = "<p title=it's>one</p><p>two</p><p title='a > b'>three</p><p title=x=\"y>four</p><p title = \"'\">five"
    assert [text for _, text in html_text.blocks_of(page)] == ["one", "two", "three", "four", "five"]


def test_long_and_broken_pages_take_little_time():
    labeller = html_text.BlockLabeller()
    started = time.monotonic()
    for page in ("<a " * 300_000, "<div>x" * 170_000, "<p a='x\" b=\"y' " * 60_000, "<!--" * 200_000, "<" * 1_000_000):
        html_text.blocks_of(page)
    assert len(labeller.probabilities([html_text.blocks_of("<p>word" * 50_000), [(("p",), "word")]])[0]) == 50_000
    assert time.monotonic() - started < 60
