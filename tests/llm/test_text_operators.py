"""Text operators against reference results, brute force and odd rows. All texts are made up for the tests."""

import gzip
import hashlib
import io
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tierline.llm import bpe, html_text, line_rules, quality, queries, token_counts, toxicity, warc
from tierline.llm.decontamination import contained_items
from tierline.llm.labelled import fold
from tierline.llm.line_dedup import drop_boilerplate
from tierline.llm.near_duplicates import near_duplicates
from tierline.llm.shared import WordHashes
from tierline.session import new_run_folder

ODD = [None, "", " ", "a", "two words", "\n\n", "x  y \n z\t", "naïve café ½ ١٢ 中文 🙂", "it's 'll  ve", "ab" * 400, "word " * 3000]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


def documents(spark, texts, **more):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return df.withColumns({k: F.lit(v) for k, v in more.items()})


def test_encoding_equals_the_reference_tokenizer(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(3)
    texts = ODD + ["".join(draw.choice(list("ab  \n\t'sr.é中́²#0\x85\x1c"), draw.integers(0, 50))) for _ in range(500)]
    sent = spark.sparkContext.broadcast(ranks)
    rows = documents(spark, texts, ids="clashes").select("doc_id", "text", bpe.round_trip_column(F.col("text"), sent).alias("r")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.r["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.r["bytes"]).decode() == text


@pytest.mark.parametrize("rule", ["first", "most"])
def test_section_tokens_sum_to_the_document(spark, ranks, rule):
    sent = spark.sparkContext.broadcast(ranks)
    df = documents(spark, [*ODD, "one line\nanother line\n\nlast"])
    counted = df.select("text", token_counts.section_tokens(F.col("text"), sent, rule=rule).alias("s"), bpe.encode_column(F.col("text"), sent).alias("ids"))
    for row in counted.collect():
        assert sum(s["n_tokens"] for s in row.s) == len(row.ids) // 4
        assert "".join((row.text or "")[s["start"]:s["stop"]] for s in row.s) == (row.text or "")


def test_tokens_over_a_boundary_follow_the_rule():
    tokens, sections = np.array([3, 8, 10]), np.array([4, 10])
    assert token_counts.attributed(tokens, sections, "first").tolist() == [2, 1]
    assert token_counts.attributed(tokens, sections, "most").tolist() == [1, 2]


def held_out(spark, data_dir, label, folds, out, job):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).join(labels, "doc_id").where(fold(F.col("doc_id"), folds) == out).select("held_out", "predicted", "score", label).collect()
    assert rows and all(r.held_out and 0 <= r.score <= 1 for r in rows)
    hit = Counter((r[label], r.predicted) for r in rows)
    return hit[1, 1] / (hit[1, 0] + hit[1, 1]), hit[0, 1] / (hit[0, 0] + hit[0, 1])


def test_quality_classifier_on_held_out_documents(spark, data_dir):
    kept, wrongly_kept = held_out(spark, data_dir, "quality", 5, 0, queries.quality_scores)
    assert kept > 0.98 and wrongly_kept < 0.05


def test_toxicity_on_held_out_documents(spark, data_dir):
    found, wrongly_found = held_out(spark, data_dir, "toxic", 3, 1, queries.toxicity_scores)
    assert found > 0.8 and wrongly_found < 0.01


def test_toxicity_locates_the_sentence():
    texts = ["The day was fine. You rotten beast. We went home."] * 20 + ["The day was fine. We went home by train."] * 60
    weights = toxicity.fit(texts, [1] * 20 + [0] * 60)
    hashes = toxicity.WordHashes()
    whole, each, starts = toxicity.score(texts[0], weights, hashes)
    (start, stop), = toxicity.spans(texts[0], starts, np.flatnonzero(each >= 0.5))
    assert whole > 0.7 and texts[0][start:stop] == "You rotten beast."
    assert toxicity.score("", weights, hashes)[0] == 0


def test_classifiers_take_odd_texts():
    weights = quality.fit(["good plain text here"] * 5 + ["bad*** bad***"] * 5, [1] * 5 + [0] * 5)
    scores = quality.score([t or "" for t in ODD], weights, quality.WordHashes())
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (quality.fit([], []) == 0).all() and toxicity.fit([], [])[:-1].sum() == 0


def test_text_statistics_equal_brute_force():
    model, hashes = line_rules.train(), WordHashes()
    draw = np.random.default_rng(5)
    texts = [t or "" for t in ODD] + ["".join(draw.choice(["a ", "b ", "# ", "c\n", "\x0b", "\xa0"], draw.integers(0, 60))) for _ in range(300)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        got = line_rules.judged(text, model, hashes)
        assert got[:5] == want
        assert got[5] == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (got[5] and got[6])


CONTENT_TEXTS = {
    "instructions": "Before you leave the cabin\n- close the shutters\n- empty the water tank\n- take the key to the farm\n- bring the ashes outside",
    "french list": "À emporter :\n1. deux couvertures épaisses\n2. une lampe à huile\n3. du pain pour trois jours\n4. une corde",
    "verse": "The mill wheel turns, the water sings,\nA heron folds its heavy wings,\nAnd down the lane the children run\nTo catch the last of all the sun",
    "german verse": "Der Schnee fällt leise auf das Feld\nEin Fuchs schleicht um das letzte Haus\nUnd alles was das Dorf noch hält\nGeht mit dem Licht im Fenster aus",
    "program": "def mean(values):\n    if not values:\n        return 0\n    total = sum(values)\n    return total / len(values)",
    "wrapped Spanish": "Cuando llegaron al pueblo ya no quedaba\nnadie en la plaza, y el reloj de la iglesia\nseguía parado en la misma hora que el día\nde la tormenta.",
}
MENU_TEXTS = {
    "English": "Home\nAbout us\nShop\nNews\nContact\nPrivacy policy\nSubscribe to our newsletter today",
    "German": "Startseite\nÜber uns\nAngebote\nKontakt\nImpressum\nDatenschutz\nAlle Rechte vorbehalten seit dem Jahr 2011",
    "French": "Accueil\nNos produits\nActualités\nContact\nMentions légales\nTous droits réservés depuis 2009 par la société",
    "one long line": "We use a cookie here. Subscribe to the newsletter, log in or sign up. " * 2 + " | ".join(["Home", "News", "Sport", "Contact", "Privacy policy", "Terms of use"] * 4),
}


@pytest.mark.parametrize(("text", "kept"), [
    *[pytest.param(t, True, id=n) for n, t in CONTENT_TEXTS.items()], *[pytest.param(t, False, id=n) for n, t in MENU_TEXTS.items()],
])
def test_kinds_of_text_outside_training(text, kept):
    assert not any(line in line_rules.LABELLED for line in text.splitlines() if len(line) > 25)
    *_, share = line_rules.judged(text, line_rules.train(), WordHashes())
    assert (share >= line_rules.CONTENT_SHARE) == kept, share


def test_viterbi_finds_the_best_sequence():
    draw = np.random.default_rng(1)
    for _ in range(30):
        x, w, m = draw.normal(size=(5, 3)), draw.normal(size=(3, 2)), draw.normal(size=(2, 2))
        total = lambda y: sum((x @ w)[i, k] for i, k in enumerate(y)) + sum(m[a, b] for a, b in zip(y, y[1:]))
        best = max(np.ndindex(*[2] * 5), key=total)
        assert tuple(line_rules.decoded(x, w, m)) == best


def test_lines_common_on_a_site_are_dropped_there_only(spark):
    rows = [(i, "a", f"own {i}\nMenu \nrare") for i in range(9)] + [(9, "a", None), (10, "b", "Menu\nx"), (11, None, ""), (12, "a", "Menu")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lines", F.lit(1))
    out = {r.doc_id: r.text for r in drop_boilerplate(df, ratio=0.85, least_pages=5).collect()}
    assert out == {**{i: f"own {i}\nrare" for i in range(9)}, 9: None, 10: "Menu\nx", 11: "", 12: ""}
    assert drop_boilerplate(df.where("false")).count() == 0


def test_copies_do_not_pass_for_a_site_template(spark):
    shared = [f"shared {k}" for k in range(6)]
    exact = ["\n".join(["Menu", *shared])] * 20
    near = ["\n".join(["Menu", *shared, f"edit {i}"]) for i in range(20)]
    own = [f"Menu\nown {i}" for i in range(80)]
    texts = exact + near + own
    out = {r.doc_id: r.text for r in drop_boilerplate(documents(spark, texts, source="s")).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, t in enumerate(texts)}
    copies = ["\n".join(shared)] * 90 + own[:10]
    assert {r.text for r in drop_boilerplate(documents(spark, copies, source="s")).collect()} == {"\n".join(shared), *(t.removeprefix("Menu\n") for t in own[:10])}


def test_a_template_is_dropped_from_thin_pages(spark):
    shared = [f"line {k} of a template that stands on every page" for k in range(20)]
    own = [" ".join(f"own{i}x{j}" for j in range(12)) for i in range(300)]
    out = {r.doc_id: r.text for r in drop_boilerplate(documents(spark, ["\n".join([*shared, t]) for t in own], source="s", _lines="clash", _site=1)).collect()}
    assert out == dict(enumerate(own))


def test_small_sites_go_by_their_ratio(spark):
    text = "\n".join(f"sentence {k} of a page that has a near copy" for k in range(30))
    rows = [(0, "two", "Menu\n" + "first page " * 20), (1, "two", "Menu\n" + "another text " * 20), (2, "copy", text), (3, "copy", text + "\nprinted"), (4, "one", "Menu")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: r.text for r in drop_boilerplate(df).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, _, t in rows}


def line_shares(rows, ratio):
    """Lines on at least `ratio` of the pages of a site, by counting; no page is a copy of another."""
    sites = {}
    for _, site, text in rows:
        sites.setdefault(site, []).append({line.strip() for line in text.split("\n")})
    return {s: {x for page in pages for x in page if x and sum(x in p for p in pages) >= max(2, ratio * len(pages))} for s, pages in sites.items()}


def test_dropped_lines_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = []
    for i in range(240):
        own = [" ".join(f"w{draw.integers(10**6)}" for _ in range(60)) for _ in range(3)]
        often = [f"line {k}" for k in range(8) if draw.random() < (k + 1) / 20]
        rows.append((i, ["a", "b", None][i % 3], "\n".join(draw.permutation([*own, *often, ""]))))
    drop = line_shares(rows, 0.2)
    out = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), ratio=0.2).collect()}
    wrong = [(site, line) for i, site, text in rows for line in text.split("\n") if (line in out[i].split("\n")) == (line in drop[site])]
    assert not wrong and any(drop.values())


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "u", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "\r\n\r\nContent-Length: 9\r\n\r\n" * 60)]
    folder = new_run_folder(spark, "test-warc")
    streams = warc.write_streams(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, 1000)
    got = {r.page_id: r for r in warc.read_archives(warc.normalise_archives(streams, folder), folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 3, 2: 3, **dict.fromkeys(range(3, 8))}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[i].url, got[i].payload) == ("about:blank" if i == 2 else "u", None if got[i].refers_to else raw)


def test_normaliser_gives_each_record_its_own_member():
    items = [warc.record(i, "u", b"x" * i * 1000, hashlib.sha1(b"x" * i * 1000).hexdigest(), None) for i in range(30)]
    new = io.BytesIO()
    index = list(warc.normalise(io.BytesIO(gzip.compress(b"".join(items))), new))
    assert [gzip.decompress(new.getvalue()[a:a + n]) for a, n in index] == items


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = [[f"w{draw.integers(3000)}" for _ in range(80)] for _ in range(6)]
    texts = [None, "", "one", "One", "a b", "a  B"]
    for words in base:
        for edits in (0, 0, 1, 2, 4, 6, 8, 12, 20):
            own = list(words)
            for i in draw.integers(80, size=edits):
                own[i] = f"n{draw.integers(9999)}"
            texts.append(" ".join(own))
    sets = [shingle_set(t, 2) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts, node=1, bands="x"), 2, 80).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_contained_items_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    word = lambda: f"w{draw.integers(5000)}"
    items = [[word() for _ in range(n)] for n in (2, 5, 12, 25, 40, 70)]
    texts = [None, ""]
    for item in items:
        for changed in (0, 1, len(item) // 3):
            own = list(item)
            for i in draw.choice(len(own), changed, replace=False):
                own[i] = "other"
            texts.append(" ".join([*(word() for _ in range(draw.integers(400))), *own, *(word() for _ in range(draw.integers(400)))]))
    table = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (98, None), (99, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contained_items(documents(spark, texts), table).collect()}
    want = set()
    for i, item in enumerate(items):
        size = min(5, len(item))
        asked = shingle_set(" ".join(item), size)
        want |= {(d, i) for d, t in enumerate(texts) if 100 * len(asked & shingle_set(t, size)) >= 80 * len(asked)}
    assert got == want and len(want) >= len(items)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a> Site</header>
    <div class="cookie-notice">We use cookies to give you a better experience on this site.</div><main><article><h1>A &lt;title&gt;</h1>
    <p>First <b>bo</b>ld &amp; plain<p>Second   with <a href=x>a link</a> in it.<!-- <p>no</p> --><form><label>Mail</label></form>
    <script>if (a < b) document.write("<p>x</p>")</script><section id="comments"><p>Thanks for sharing this, I liked it very much.</p></section>
    <p>Last.</p></article></main><aside>Related: <a>more</a></aside><footer>&copy; <a>Privacy policy here</a>"""
    tree = html_text.trained_tree()
    assert html_text.main_text(page, tree) == "A <title>\n\nFirst bold & plain\n\nSecond with a link in it.\n\nLast."
    assert [html_text.main_text(t, tree) for t in (None, "", "<p", "<script>x")] == [""] * 4


@pytest.mark.parametrize(("wrapper", "kept"), [
    ('<div class="content-sidebar-wrap">', True), ("<div class='page has-sidebar'>", True), ('<div class="sidebar"><main>', True),
    ('<div class="sidebar"><article>', True), ("<div hidden><article>", False), ('<div id="comments"><article>', False), ('<div class="left-sidebar">', False),
    ('<article class="post category-social">', True), ('<article class="post tag-cookies comments-open">', True), ('<main class="search">', True),
    ('<div class="share-story">', True), ('<div class="search-results-article">', True), ('<div class="tag-cookies">', True), ("<article hidden>", False),
    ('<article class="post"><article class="comment">', False), ('<div class="related-posts">', False), ('<div class="sidebarWrapper">', False),
    ('<form action="/"><header>Site</header><div>', True), ("<form><label>Mail</label>", False),
])
def test_layout_classes_do_not_hide_the_article(wrapper, kept):
    text = " ".join(["word"] * 60)
    assert html_text.main_text(f"{wrapper}<p>{text}</p><p>{text}</p>", html_text.trained_tree()) == (f"{text}\n\n{text}" if kept else "")


def test_links_in_an_article_are_part_of_it():
    text = " ".join(["word"] * 40)
    page = f"<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article><p>{text}</p><ul><li><a>First source</a><li><a>Second</a><li><a>Third one</a></ul></article>"
    assert html_text.main_text(page, html_text.trained_tree()) == f"{text}\n\nFirst source\n\nSecond\n\nThird one"


def test_pipeline_keeps_the_columns_and_clean_documents(spark, data_dir):
    corpus = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_dir, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    for _, stage in corpus.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    encoded = corpus.run(spark, folder)
    assert encoded.where("NOT round_trip").count() == 0 and encoded.count() > 100


def test_one_row_of_each_group_is_kept_whatever_its_id(spark, data_dir):
    corpus = pytest.importorskip("corpus_pipeline")
    a, b = (" ".join(f"{k}{i}" for i in range(50)) for k in "ab")
    rows = [(1, a), (2, a), (2, b), (3, "once more"), (3, "once more"), (4, ""), (4, ""), (5, ""), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus.keep_one_of_each_group(spark, docs, data_dir).collect()
    assert corpus.keep_one_of_each_group(spark, docs.withColumn("_row", F.lit(1)), data_dir).count() == len(kept)
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, "once more"), (4, ""), (5, ""), (None, a), (None, a)])
