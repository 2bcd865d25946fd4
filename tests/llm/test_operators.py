"""Each operator against a plain reading of what it should do, on small odd tables."""

from __future__ import annotations

import itertools
import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm import (fingerprints, id_codec, id_files, languages, mixing, packing, pages, scoring, shingle_join,
                             token_totals, vector_join)
from stockledger.llm.subwords import encoder
from stockledger.llm.workers import tokenizer_path
from stockledger.session import new_work_path


@pytest.fixture(scope="module")
def expected_ids(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect()]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, dtype="<u4").tolist()


def test_packing_places_every_id_once(odd_docs, expected_ids):
    pieces = packing.pack(odd_docs, tokenizer_path()).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for _, ids in expected_ids)
    whole = {i: ids + [packing.END_ID] for i, ids in expected_ids}
    assert all(ids_of(p.ids) == whole[p.doc_id][p.start:p.start + p.length] for p in pieces if p.doc_id != 2)
    padding = tokens = 0
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= packing.WINDOW
        tokens += end
        padding += 0 if end & (end - 1) == 0 else packing.WINDOW - end
    assert padding < 0.25 * tokens  # a few partly filled last sequences in a tiny table


def test_id_files_round_trip(spark, odd_docs, expected_ids):
    path = new_work_path(spark, "ids")
    id_files.write_ids(odd_docs, path, tokenizer_path())
    rows = sorted(id_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in expected_ids), key=lambda i: (i is not None, i))
    assert sorted(ids_of(r.ids) for r in rows) == sorted(ids + [id_files.END_ID] for _, ids in expected_ids)


@pytest.mark.parametrize("ids", [[], [0], [65535] * 5, list(range(5000)) * 2, [7] * 9000])
def test_codec_round_trip_and_damage(ids):
    frame = id_codec.encode(np.array(ids, dtype=np.uint16), block=512)
    assert id_codec.decode(frame).tolist() == ids
    if len(ids) > 9000:
        with pytest.raises(ValueError):
            id_codec.decode(frame[:-40] + bytes(40))


def test_an_id_gets_shorter_once_its_block_has_shown_it():
    # Invented ids: each block draws from 200 of 20,000, without any order that a context could learn.
    rng = np.random.default_rng(1)
    few = [rng.choice(rng.integers(0, 20_000, 200), id_codec.BLOCK) for _ in range(100)]
    together, mixed = np.concatenate(few), rng.permutation(np.concatenate(few))
    assert len(id_codec.encode(together)) < 0.8 * len(id_codec.encode(mixed))


def test_frequencies_are_sorted_a_few_times_a_block():
    parts = id_codec.stretches(id_codec.BLOCK)
    assert [begin for begin, _ in parts] == [0, *(end for _, end in parts[:-1])] and parts[-1][1] == id_codec.BLOCK
    assert sum(id_codec.LISTED + begin for begin, _ in parts) < 15 * id_codec.BLOCK  # places sorted for each id


def test_mix_meets_targets_within_three_copies(odd_docs):
    rows = mixing.mix(odd_docs, mixing.words_in()).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.copies <= 3 for r in rows)
    total = {r.source: r.target for r in rows}
    assert math.isclose(sum(total.values()), sum(r["size"] for r in rows), rel_tol=1e-9)
    taken = sum(r["size"] * r.copies for r in rows if r.source == "s")
    assert abs(taken - total["s"]) <= 10


def test_languages_are_told_apart(odd_docs):
    model = languages.fit(odd_docs.filter("doc_id < 150"))
    found = {r.doc_id: r for r in languages.identify(odd_docs, model).collect()}
    assert all(found[100 + i].lang_pred == ("de" if i % 2 else "en") for i in range(60))
    assert [found[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3 and found[4].score == 0
    mixed = odd_docs.sparkSession.createDataFrame(
        [("the cat sleeps above the oven and the cat sleeps " * 3 + "die katze schläft über dem ofen und die katze " * 3,)],
        "text string")
    spans = languages.identify(mixed, model).first().spans
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[0].words - 30) <= 1


def test_unlabelled_texts_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = languages.with_known_language(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 3  # the null, the empty and the blank text


def plain_links(docs) -> dict:
    grams = {}
    for r in docs.filter("doc_id IS NOT NULL").collect():
        words = (r.text or "").split()
        grams[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return {a: {b for b in grams if a != b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
            for a in grams}


def test_similar_documents_match_brute_force(odd_docs):
    base = " ".join(f"w{i}" for i in range(80))
    copies = odd_docs.sparkSession.createDataFrame(
        [(1000 + k, base.replace(f" w{k} ", f" v{k} ")) for k in range(1, 60)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(copies)
    expected = plain_links(docs)
    for r in shingle_join.similar_documents(docs).filter("doc_id IS NOT NULL").collect():
        assert r.n_links == len(expected[r.doc_id])
    assert shingle_join.without_similar(docs.sparkSession, docs, "").count() < docs.count() - 50


@pytest.mark.parametrize("fillers", [20, 1200])
def test_texts_meet_all_rows_under_their_prefix(spark, fillers):
    # Made-up signatures: two that share a prefix in every tree, and many others that sort between them.
    trees = shingle_join.trees_for(0.8, 0.999)
    rng = np.random.default_rng(2)
    pair = rng.integers(0, 256, (trees, shingle_join.STEP), dtype=np.uint8)
    rows = []
    for last in (0, 255):
        pair[:, shingle_join.PREFIX:] = last
        rows.append((len(rows), pair.tobytes()))
    for tree in range(trees if fillers < 100 else 1):
        for _ in range(fillers):
            other = rng.integers(0, 256, pair.shape, dtype=np.uint8)
            other[tree] = [*pair[tree, :shingle_join.PREFIX], *[128] * (shingle_join.STEP - shingle_join.PREFIX)]
            rows.append((len(rows), other.tobytes()))
    signed = spark.createDataFrame(rows, "id bigint, signature binary")
    assert {tuple(r) for r in shingle_join.candidates(signed, trees, 0.6).collect()} == {(1, 0)}


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (3, text + " more")], "doc_id bigint, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.n_links, r.class_id) for r in found) == [(1, 1, 1), (1, 1, 1), (3, 1, 1)]


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(5, 8))
    rows = [(i, (centre[i % 5] + rng.normal(size=8) * 0.12).tolist()) for i in range(200)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [1.0] * 3),
           (None, [1.0] * 8), (3, rows[3][1])]
    found = vector_join.similar_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"))
    data = np.array([v for _, v in rows])
    data /= np.linalg.norm(data, axis=1)[:, None]
    links = (data @ data.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in found.collect()}
    assert [got[i].n_links for i in range(200)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


def test_page_keeps_only_the_article(spark):
    # An invented page.
    page = ("<header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Title &amp; more</h1><p>One<br>two\n three<p>Short.</p><aside>Related</aside></article>"
            "<section id=comments><article><p>First comment, quite a long one, to be sure.</p></article></section>"
            "<script>var t='</p>'</script><footer>(c)</footer>")
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "<nav><a>only</a></nav>", "old")],
                                 "page_id int, html string, text string")
    assert {r.page_id: r.text for r in pages.extract(rows).collect()} == {
        1: "Title & more\nOne two three\nShort.", 2: "", 3: ""}


@pytest.mark.parametrize("quote", ["'", '"'])
def test_tags_with_long_values_are_read_whole(quote):
    # Invented pages.
    value = quote + "<p>no page text, class=x > " * 1000 + quote
    page = f"<article><p>Text.</p><div data-state={value} class=sidebar>Advert</div><p data-x={value}>More.</p></article>"
    assert pages.main_text(page, pages.article_tree()) == "Text.\nMore."
    many = "<article " + " ".join(f"data-{i}={quote}>{quote}" for i in range(3000)) + "><p>Text.</p></article>"
    assert pages.main_text(many, pages.article_tree()) == "Text."


def test_unclosed_quotes_end_with_their_tag():
    # Invented pages.
    assert pages.main_text("<article><p class='x>Text.</p><p>More.</p></article>", pages.article_tree()) == "Text.\nMore."
    hostile = "<article>" + "<a b='\">" * 200_000 + "<p>Text.</p></article>"
    start = time.perf_counter()
    pages.text_blocks(hostile)
    assert time.perf_counter() - start < 20


def test_fingerprints_survive_small_edits(odd_docs):
    known = fingerprints.lexicon(odd_docs.select(F.coalesce("text", F.lit("")).alias("text")), 0.0, 1.0)
    text = " ".join(f"word{i} wort{i + 1} cat oven" for i in range(0, 60, 2))
    one, same, edited, other = fingerprints.fingerprints([text, text, text.replace("word4 ", "x "), "katze ofen"], known)
    assert one == same and fingerprints.likeness(one, edited) > 0.7 > 0.2 > fingerprints.likeness(one, other)
    assert fingerprints.fingerprints(["", "zzz"], known)[0].startswith("text")


def test_token_totals_are_signed_and_idempotent(spark):
    kind = "change string, source string, lang string, tokenizer_version string, tokens bigint, old_tokens bigint"
    store = new_work_path(spark, "totals")
    first = spark.createDataFrame([("insert", "a", "en", "v", 10, None), ("insert", "a", "en", "v", 5, None),
                                   ("insert", None, None, "v", 7, None)], kind)
    second = spark.createDataFrame([("delete", "a", "en", "v", 5, None), ("revise", "a", "en", "v", 12, 10),
                                    ("delete", None, None, "v", 7, None)], kind)
    assert token_totals.totals(spark, store).count() == 0
    assert token_totals.commit(spark, store, "1", first)
    assert not token_totals.commit(spark, store, "1", first)
    assert token_totals.commit(spark, store, "2", second)
    assert [tuple(r) for r in token_totals.totals(spark, store).collect()] == [("a", "en", "v", 1, 12)]


def test_scores_count_exactly_and_beat_counts_alone(odd_docs):
    rows = {r.doc_id: r for r in scoring.score_texts(odd_docs, F.col("doc_id") < 150, tokenizer_path()).collect()}
    assert rows[4].n_tokens == rows[5].n_tokens == rows[6].n_tokens == 1 and rows[7].n_tokens == 30_001
    unseen = [r for i, r in rows.items() if i is not None and i >= 150]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    learnt = [r for r in odd_docs.filter("doc_id < 150").collect()]
    assert rows[1].train_tokens == sum(len((r.text or "").split()) + 1 for r in learnt)


def test_base_score_and_counts_equal_plain_counting(odd_docs):
    rows = {r.doc_id: r for r in scoring.score_texts(odd_docs, F.col("doc_id") < 130, tokenizer_path()).collect()}
    plain = [(r.doc_id, [w.lower() if w.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), w)
                         for w in re.findall("[^ \t-\r]+", r.text or "")] + [None]) for r in odd_docs.collect()]
    seen = Counter(w for i, words in plain if i is not None and i < 130 for w in words)
    whole = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for i, words in plain:
        assert rows[i].n_tokens == len(words) and rows[i].n_known == sum(seen[w] > 0 for w in words)
        assert rows[i].base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / whole) for w in words))


def test_chances_of_all_words_add_up_to_at_most_one(spark):
    # One-letter vocabulary: every word of up to three letters and signs, after the same text.
    path = tokenizer_path()
    texts = ["ab ba, a b! ab, a-b ba b "] * 50
    ids = encoder(path).encode(pa.array(texts))
    counts = np.bincount(ids.flat, minlength=1 << 16)
    model = scoring.AttentionModel(counts)
    model.begin(ids.flat, ids.lengths)
    last = scoring.last_group(path, counts, len(" ".join(texts).split()))
    words = ["".join(w) for size in (1, 2, 3) for w in itertools.product("ab,!-", repeat=size)]
    _, bounds, guess, at_end = scoring._by_context(path, model, pa.array([f"ab ba, {w}" for w in words]), last)
    after_two_words = guess[bounds[1:] - 1]
    assert 0.5 < (10 ** after_two_words).sum() <= 1


def test_context_is_learnt_from_all_texts(spark):
    # Invented texts.
    path = tokenizer_path()
    texts = [f"{a} {b} " * 400 for _ in range(300) for a, b in (("left", "cat"), ("right", "oven"))]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = encoder(path).encode(pa.array(["left cat right oven", "left cat " * 20, "left oven " * 20]))
    known = np.sort(scoring.word_hashes(pa.array(["left", "right", "cat", "oven"])))
    model, words = scoring.learn_context(training, path, np.bincount(ids.flat, minlength=1 << 16), known,
                                         np.full(4, 120_000), 480_000.0, 0.9)
    assert words.sum() == 2 * 400 * len(texts)  # every word helps to weigh the views
    _, likely, unlikely = np.split(model.score(ids.flat, ids.lengths)[0], ids.ends[:-1])
    assert likely.sum() > unlikely.sum() + 1


def test_a_place_weighs_few_of_the_classes():
    model = scoring.AttentionModel(np.arange(1 << 16)[::-1])
    wanted = np.arange(512)
    weighed = sum(len(wanted[some]) * weights.shape[1] for some, weights, _ in model._choices(wanted))
    assert weighed < 512 * 512 / 3
    ids = np.arange(600)  # made-up text of every class
    chances = [model.score(np.append(ids[:5], i), np.array([6]))[0][-1] for i in ids[:510]]
    assert 0.9 < (10.0 ** np.array(chances)).sum() <= 1.0001


def test_the_views_are_weighed_by_their_fit():
    good, bad = np.full(50, -1.0), np.full(50, -4.0)
    assert scoring.fitted_share(bad, good) < 0.05 < 0.95 < scoring.fitted_share(good, bad)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.filter("doc_id < 0")
    assert packing.pack(none, tokenizer_path()).count() == 0
    assert mixing.mix(none, mixing.words_in()).count() == 0
    assert languages.identify(none, languages.fit(none)).count() == 0
    assert shingle_join.similar_documents(none).count() == 0
    assert scoring.score_texts(none, F.lit(True), tokenizer_path()).count() == 0
    path = new_work_path(spark, "none")
    id_files.write_ids(none, path, tokenizer_path())
    assert id_files.read_ids(spark, path).count() == 0
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
