"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash

from meteolake.llm import exact, language, matrices, mixing, packing, pages, quality, simhash, substrings, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(60))
# Made-up texts: copies, near copies, a shared passage, blanks, NULL and a very long text.
TEXTS = ["One two  three.", "One two three.", "Onetwo\nthree.", "", None, " \n\t", "the same words again and again " * 8,
         f"first {PASSAGE} end", f"second {PASSAGE} other end", f"third {PASSAGE}", "lang " * 30_000,
         *(" ".join(f"w{i}" for i in range(300) if i != gap) for gap in (7, 150, 290)), "#* | x &\nx\nx\n\nx <b>"]
COLUMNS = "doc_id long, text string, lang string, source string, row long, size int, key string, fingerprint int"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with extra columns whose names the operators also use inside."""
    rows = [(i, text, "en", [None, "b", "a", "ä"][i % 4], 1, 2, "k", 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and rows without an id."""
    rows = [(i, text, None, None, 1, 2, "k", 3) for i, text in [(None, "a b c"), (None, "a b c"), (5, "a bc"), (5, "a bc"),
                                                                (None, None)]]
    return spark.createDataFrame(rows, COLUMNS)


def words(text):
    return WORD.findall(text or "")


def test_fingerprints_compose():
    data = bytes(np.random.default_rng(1).integers(0, 256, 3 * exact.CHUNK + 17, np.uint8))
    value = 0
    for byte in data:
        value = (value * exact.BASE + byte) % exact.PRIMES[0]
    assert exact.fingerprint(data) >> 31 == value
    assert exact.fingerprint(b"") == 0


def test_exact_duplicates(docs, odd):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), i))
    rows = exact.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        plain = "".join(words(TEXTS[row.doc_id]))
        assert (row.keep_id, row.group_size) == (min(groups[plain])[1], len(groups[plain]))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert sorted((r.group_size, r.kept) for r in exact.exact_duplicates(odd).collect()) == [
        (1, True), (4, False), (4, False), (4, False), (4, True)]
    assert exact.without_exact_duplicates(docs).columns == docs.columns
    for empty in (exact.exact_duplicates(docs.limit(0)), exact.without_exact_duplicates(docs.limit(0))):
        assert empty.count() == 0


def test_chunks_tell_collided_fingerprints_apart(spark, scratch):
    # Made-up profiles: three texts share length and fingerprint, two of them are equal; most rows are copies of a fourth.
    rows = [(1, 9, 8, 5, [b"a", b"b"], "x", 1), (2, 9, 8, 5, [b"a", b"c"], "y", 2), (3, 9, 8, 5, [b"a", b"b"], "x", 3),
            (4, 9, 8, 6, [b"a", b"b"], "z", 4), *((i, 9, 7, 5, [b"a"], "w", i) for i in range(5, 2_100))]
    spark.createDataFrame(rows, f"{exact.PROFILE}, row long").write.parquet(f"{scratch}/profiles")
    found = exact.with_groups(spark.read.parquet(f"{scratch}/profiles")).collect()
    assert {r.doc_id: (r.group_size, r.best.doc_id) for r in found} == {
        1: (2, 1), 2: (1, 2), 3: (2, 1), 4: (1, 4), **{i: (2_095, 5) for i in range(5, 2_100)}}
    assert len(found) == len(rows)


def test_near_duplicates(docs, odd):
    def fingerprint(text):
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 4]), 42) for i in range(max(1, len(own) - 3))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in group:
        group = [min(g for g, other in zip(group, prints, strict=True) if (other ^ own).bit_count() <= 4) for own in prints]
    rows = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.near_duplicates(odd).count() == 5


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, text), (None, text), (None, "alone"), (None, "alone"), (7, "another one")]
    landed = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (exact.without_exact_duplicates, simhash.without_near_duplicates):
        left = stage(landed)
        assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame(
            [(1, text), (None, "alone"), (7, "another one")], landed.schema).collect()))


def test_links_connect_every_group_with_few_links():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 62, 4, np.uint64)
    values = np.unique([c ^ np.uint64(1 << int(a) | 1 << int(b)) for c in centre for a, b in rng.integers(0, 62, (40, 2))])
    found = simhash.linked(values, 4)
    assert len(found) == len(values) - 4  # one link for each value but one in a group
    assert all((int(values[a]) ^ int(values[b])).bit_count() <= 4 for a, b in found)


def test_repeats_are_removed(docs, odd):
    first = {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    for row in substrings.without_repeats(docs).collect():
        own = words(TEXTS[row.doc_id])
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(w for j, w in enumerate(own) if j not in gone)
    assert sum(r.n_removed for r in substrings.without_repeats(odd).collect()) == 0


def test_different_passages_with_half_a_hash_in_common_stay(spark):
    names = [f"w{i}" for i in range(600)]
    hashes = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
    # All passages share eleven words and differ in the first and the last.
    first, last = (x.ravel() for x in np.meshgrid(np.arange(600), np.arange(600)))
    whole = substrings.rolled(np.array([hashes[first], *(np.full(len(first), h) for h in hashes[:11]), hashes[last]]), 13)[0]
    half = whole.astype(np.uint32)
    order = np.argsort(half)
    at = np.flatnonzero(np.diff(half[order]) == 0)
    pairs = [[" ".join([names[first[i]], *names[:11], names[last[i]]]) for i in (order[k], order[k + 1])] for k in at]
    assert pairs
    rows = [(i, text) for i, text in enumerate(text for pair in pairs for text in pair)]
    left = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in left if r.n_removed] == []


def test_mixing_meets_targets(docs, odd):
    rows = mixing.mixed(docs, block=64).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(r["size"] == len(words(TEXTS[r.doc_id])) and r.taken <= 2 * r["size"] for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = [None, "b", "a", "ä"][r.doc_id % 4]
        sizes[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
    # By hand: weights a 5, b 2, ä 1, none 5; shares above twice the size are dealt out again.
    weight, left, total = {"a": 5, "b": 2, "ä": 1, None: 5}, set(sizes), 1.5 * sum(sizes.values())
    expected = {}
    while True:
        level = (total - sum(expected.values())) / sum(weight[s] for s in left)
        over = {s for s in left if weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        expected |= {s: 2 * sizes[s] for s in over}
        left -= over
    expected |= {s: weight[s] * level for s in left}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert mixing.mixed(odd).count() == 5
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed_corpus(docs).columns == docs.columns


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(5)
    for capacity, n in [(8, 30), (64, 500), (2048, 3000)]:
        lengths, counts = np.unique(rng.integers(1, capacity + 1, n), return_counts=True)
        plan = packing.pack(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), capacity)
        rows = sorted(plan.rows)
        after = {(a[0], a[1]): b[1] if b[0] == a[0] else int(counts[lengths == a[0]][0])
                 for a, b in zip(rows, [*rows[1:], (0, 0)], strict=True)}
        filled = {}
        for length, rank, sequence, each, offset in rows:
            for k in range(after[length, rank] - rank):
                filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert sum(map(len, filled.values())) == n
        for places in filled.values():
            ends = np.cumsum([0, *(length for _, length in sorted(places))])
            assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(filled) <= 1.02 * (lengths @ counts) / capacity + 2


def test_word_ids_equal_whole_text_ids():
    coder = tokens.coder(tokens.tokenizer_file())
    texts = [t or "" for t in TEXTS] + ["The cat's, don't <|endoftext|>, x'll", "ΑΣ. İstä a\x1cb 12,3 ..,. a|b 中文。 Å"]
    whole = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [code.ids for code in whole]


def test_ids_of_letters_written_with_marks():
    coder = tokens.coder(tokens.tokenizer_file())
    texts = ["\u092a\u0958, \u095c\u095c. a\u095d*** \u0130, \ufb1d| J\u030c, \u0958\u0958", "", None, " \n", "\u0915\u093c,"]
    whole = coder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [code.ids for code in whole]


def test_a_word_is_tokenized_once_whatever_its_case_and_punctuation():
    coder = tokens.WordCoder(tokens.tokenizer_file())
    tokenizer, sent = coder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    coder.tokenizer = Recorder()
    for _ in range(2):
        coder.encode(["Lighthouse*** lighthouse", "lighthouse, LIGHTHOUSE&&&"])
    assert " ".join(sent).lower().count("lighthouse") == 1


def test_packed_pieces_and_matrices_hold_all_ids(docs, odd):
    ids = [np.frombuffer(i, "<u4").tolist() + [0] for i in tokens.coder(tokens.tokenizer_file()).encode(TEXTS)]
    found = {}
    for m in matrices.token_matrices(docs, rows=4).collect():
        matrix = np.frombuffer(m.ids, f"<u{m.id_bytes}").reshape(m.n_rows, m.width)
        for s in m.segments:
            found.setdefault(s.doc_id, []).append((s.start, matrix[s.row, s.offset:s.offset + s.length].tolist()))
            assert s.offset in m.cumulative[s.row] and s.offset in m.resets[s.row]
    assert [sum((part for _, part in sorted(found[i])), []) for i in range(len(TEXTS))] == ids
    rows = packing.packed(docs).collect()
    assert Counter(r.doc_id for r in rows for _ in range(r.length)) == {i: len(own) for i, own in enumerate(ids)}
    assert packing.packed(odd).count() == 5 and packing.packed(docs.limit(0)).count() == 0


def test_language_on_held_out_documents(spark, sf001, odd):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.language_of_documents(spark, sf001).where("held_out").collect()
    labelled = [r for r in rows if truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in labelled) >= 0.97 * len(labelled)
    unknown = language.predicted(odd, language.fit(odd)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def test_language_made_of_copies_and_texts_without_letters(spark):
    french = "un texte que beaucoup de pages ont en commun"
    for i in range(3):
        rows = [(f"{french} {i}", "fr")] * 2000 + [(f"an english text with number {n}", "en") for n in range(50)]
        model = language.fit(spark.createDataFrame(rows, "text string, lang string").repartition(4))
        texts = spark.createDataFrame([(1, french), (2, "½ ² ⅷ 12 _")], "doc_id long, text string")
        assert [r.lang_pred for r in language.predicted(texts, model).orderBy("doc_id").collect()] == ["fr", "und"]


def test_learning_many_words_takes_little_memory_of_the_driver(spark):
    # Made-up words, each twice in one of four languages.
    texts = spark.range(80).selectExpr(
        "concat('l', id % 4) AS lang",
        "array_join(transform(sequence(0, 499), i -> translate(hex(1000000 + 500 * id + i), '0123456789', 'ghijklmnop')), ' ') AS text")
    texts = texts.selectExpr("lang", "concat(text, ' ', text) AS text")
    tracemalloc.start()
    try:
        model = language.fit(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model["languages"] == ["l0", "l1", "l2", "l3"]
    assert len(model["terms"][0]) == 40_000
    assert peak < 250 * 40_000, f"{peak} bytes"


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with words of its own two letters.
    codes = [a + b for a in "abcdefghijk" for b in "lmnopqrstuv"]
    rows = [(i, f"{c}{c} {c}{c[::-1]} {c}{c}{c} " * 5, c) for i, c in enumerate(codes)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predicted(texts, language.fit(texts)).collect()}
    assert found == dict(enumerate(codes))


def test_statistics(docs, odd):
    text = TEXTS[-1]
    assert quality.statistics(text)[:5] == (8, 11, 6, 1, 0)
    assert quality.statistics("a b c d e a b c d e")[4] == 10
    assert quality.statistics(None)[:5] == (0, 0, 0, 0, 0)
    verdicts = quality.judged(odd, quality.fit(np.zeros((0, 10)), np.zeros(0))).collect()
    assert len(verdicts) == 5 and not any(r.kept for r in verdicts)


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 10))
    good = ((x[:, 0] > 0.4) & (x[:, 2] < 0.6)).astype(float)
    trees = quality.fit(x[:3000], good[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == good[3000:]).mean() > 0.97
    for feature in np.flatnonzero(quality.DIRECTIONS < 0):
        line = np.repeat(x[:50], 20, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 20), 50)
        assert (np.diff(trees.score(line).reshape(50, 20), axis=1) <= 1e-12).all()


def main_texts(spark, htmls, url="http://a.example/x"):
    """The main text of each page of one made-up host."""
    rows = spark.createDataFrame(list(enumerate([url] * len(htmls))), "page_id long, url string")
    rows = rows.join(spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string"), "page_id")
    return [r.text for r in pages.extracted(rows).orderBy("page_id").collect()]


def test_main_text(spark):
    page = "<nav>Menu</nav><div id=x><p>One &amp; <b>two</b>\n three<p>Four<br>five</div><div class='comments'><p>Hi</div>"
    assert main_texts(spark, [page, f"<article>{page}</article>", None, ""]) == ["One & two three\nFour\nfive"] * 2 + ["", ""]
    site = [(i, "http://a.example/x", f"<body><div>Since 1999</div><div><p>Story {i}</div></body>") for i in range(8)]
    rows = pages.extracted(spark.createDataFrame([*site, (9, None, None), (None, "x", "<p>y")], "page_id long, url string, html string"))
    assert {(r.page_id, r.text) for r in rows.collect()} == {*((i, f"Story {i}") for i in range(8)), (9, ""), (None, "y")}


def test_text_outside_a_teaser_article_stays(spark):
    site = [f"<div>About</div><article>Teaser {i}</article><div><p>Story {i}</div>" for i in range(5)]
    assert main_texts(spark, site) == [f"Teaser {i}\nStory {i}" for i in range(5)]


def test_templates_count_all_different_pages(spark):
    long = "word " * 5000
    site = [f"<div>Since 1999</div><div><p>{long}{i}</div>" for i in range(4)] * 2 + ["<table><tr><td>Other layout</table>"]
    assert main_texts(spark, site) == [f"{long}{i}" for i in range(4)] * 2 + ["Other layout"]


def test_names_alone_do_not_discard_the_main_part(spark):
    assert main_texts(spark, [
        "<div class='has-sidebar'><p>One</div>", "<article class='post tag-cookies category-social'>Two</article>",
        "<div class=widget><article>Three</article></div>", "<div class=banner><p>A long story</div><p>End",
        "<article>Four</article><div class='ad big'>Buy</div>"]) == ["One", "Two", "Three", "A long story\nEnd", "Four"]


def test_template_is_removed_only_at_its_path(spark):
    site = [f"<ul><li>Sports<li>News</ul><div><h2>{'Sports' if i == 0 else f'Topic {i}'}</h2><p>Story {i}</div>" for i in range(6)]
    assert main_texts(spark, site)[:2] == ["Sports\nStory 0", "Topic 1\nStory 1"]


def test_near_copies_keep_their_article(spark):
    shared = "<h2>Storm over the coast</h2><p>The same long story stands on all of these pages"
    site = [f"<div>Since 1999</div><article>{shared}<p>Edition {i}</article>" for i in range(6)]
    site += [f"<div>Since 1999</div><article><h2>Topic {i}</h2><p>Another story, number {i}</article>" for i in range(6)]
    texts = main_texts(spark, site)
    assert texts[0] == "Storm over the coast\nThe same long story stands on all of these pages\nEdition 0"
    assert texts[6] == "Topic 0\nAnother story, number 0"


def test_deep_nesting_takes_linear_time(spark):
    assert main_texts(spark, ["<div>" * 100_000 + "deep" + "</div>" * 100_000, "<p>" + "<b>" * 100_000 + "bold"]) == ["deep", "bold"]
