"""Corpus operators against plain recomputation on small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from vitalstat.llm import archive, components, embeddings, extraction, jaccard, languages, mixing, packing, quality, repeats, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_words string"


def made_up_texts():
    """Texts with near copies, shared passages, ties, repeated rows, nulls and odd spaces."""
    pick = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    passage = " ".join(pick.choices(words, k=45))
    texts = [None, "", " \t\n", "One", "one", "a b", "A  b\x0b", "x\x85y z", "the same " * 60, "the same " * 30]
    for _ in range(25):
        base = pick.choices(words, k=pick.choice([3, 8, 12, 19, 25, 60, 150]))
        for _ in range(pick.randrange(1, 5)):
            copy = list(base)
            copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy) + ("\n" + passage if pick.random() < 0.3 else ""))
    rows = [(n, t, f"s{n % 4}" if n % 7 else None, "kept") for n, t in enumerate(texts)]
    return rows + [rows[12], rows[12], (None, texts[11], "s1", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


def key(row):
    return tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in row)


def same(got, want):
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("size, percent", [(1, 60), (3, 90), (5, 80)])
def test_links_are_those_of_all_pairs(docs, size, percent):
    rows = made_up_texts()
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    same(jaccard.link_similar(docs, words=size, percent=percent).collect(),
         [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)])


@pytest.mark.parametrize("group", [repeats.GROUP_SUFFIXES, 20, 1])
def test_repeated_spans_do_not_depend_on_the_size_of_groups(docs, group):
    """Small groups give keys with many suffixes longer prefixes."""
    rows = [r for r in made_up_texts() if r[0] is not None][:-2]
    for length in (1, 3, 8, 35):
        places = collections.defaultdict(list)
        for n, text, *_ in rows:
            w = WORD.findall(text or "")
            for i in range(len(w) - length + 1):
                places[tuple(w[i:i + length])].append((n, i))
        want = {p for found in places.values() if len(found) > 1 for p in found}
        table = docs.sparkSession.createDataFrame(rows, DOCS)
        got = repeats.repeated_spans(table, "doc_id", length=length, group=group).collect()
        assert {(r.row, i) for r in got for i in range(r.begin, r.end - length + 1)} == want


def test_every_repeated_passage_goes(docs):
    rows = made_up_texts()
    words = [WORD.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for row, w in zip(rows, words):
        cut = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want.append((row[0], len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut)))
    assert any(r[2] for r in want)
    same(repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect(), want)


def test_measures_match_a_count_by_hand(docs):
    row = quality.measure(docs.sparkSession.createDataFrame(
        [(1, "a b c\n#d a b c\na b c\n \n \n", "s", None), (2, None, None, None)], DOCS)).orderBy("doc_id").collect()
    assert [row[0][m] for m in quality.METRICS] == [10, 11, 1, 1, 9]
    assert [row[1][m] for m in quality.METRICS] == [0] * 5


def test_offending_host_loses_only_documents_that_break_its_rule(spark):
    prose = " ".join(f"word{n}" for n in range(60))
    rows = [(n, prose if n % 2 else prose.replace("word", "# "), "bad", None) for n in range(40)]
    rows += [(100 + n, prose, None, None) for n in range(40)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, DOCS))).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 40, 2))


def test_mix_keeps_to_targets_and_repeats_no_text_too_often(spark):
    rows = [(n, "w " * (n % 90), f"s{n % 3}" if n % 50 else None, None) for n in range(3000)]
    first, again = (mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect() for _ in range(2))
    same(first, [tuple(r) for r in again])
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in first:
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    assert target[None] == 3 * sizes[None]  # weight 1 of 7 is more than it has
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] + 2 * mixing.BLOCK_WORDS for s in target)


def test_mix_takes_small_sources_up_to_their_targets(spark):
    rows = [(n, "w " * 100, "large", None) for n in range(600)] + [(1000 + n, "w " * (60 + 7 * n), f"small {n}", None) for n in range(40)]
    rows.append((2000, "", "without words", None))
    got = [r for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect() if r.source != "large"]
    assert [(r.source, r.taken) for r in got] == [(r.source, 3 * r["size"]) for r in got]
    assert all(math.isclose(r.taken, r.target) for r in got)


def test_packing_round_trip(docs):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(file)
    want = []
    for number, text, *_ in made_up_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want += [(number, k, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
    got = packing.pack_documents(docs, file, capacity=64).collect()
    same([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got], want)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 1


def test_archive_stores_equal_payloads_once(spark, scratch_dir):
    large = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "http://a/", "small"), (4, "x", "small"), (5, "y", None), (None, "z", large)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = archive.read_archive(spark, f"{scratch_dir}/warc").collect()
    types = {1: ("revisit", 2), None: ("revisit", 2)}
    same([(r.page_id, r.payload.decode(), r.payload_digest, r.record_type, r.refers_to) for r in got],
         [(i, h or "", hashlib.sha1((h or "").encode()).hexdigest(), *types.get(i, ("response", None))) for i, _, h in pages])
    assert archive.read_records(spark, f"{scratch_dir}/warc").where("payload is not null").count() == 4


def test_extraction_leaves_template_and_marked_parts(spark):
    page = ("<title>t</title><nav><ul><li>menu{0}</ul></nav><article><h1>Head {0} &amp; more</h1><div>Read our terms</div><p>First  {0}"
            "<p>second <b>bold</b><script>'</p>'</script><form>form</form></article><div class='comments'>comment</div><footer>end")
    pages = [(n, f"http://h.example/{n}", page.format(n)) for n in range(4)] + [(9, None, None), (10, "", "plain")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{n: f"Head {n} & more\nFirst {n}\nsecond bold" for n in range(4)}, 9: "", 10: "plain"}


def test_extraction_of_odd_markup(spark):
    pages = {
        '<body class="has-sidebar post"><div class="page-sidebar"><article class="social-science"><p>Text</article></div><p class=sidebar>no': "Text",
        "<div class='social-science'><p>Text</div><div class='cookie-banner'>no</div>": "Text",
        "<div>" * 10_000 + "Deep": "Deep",
        '<p class="x>Hello': "Hello",
        "a <b '" * 170_000: None,
        "<article><p>Text</article><section class='comments'><article>no</article></section>": "Text",
    }
    rows = [(n, f"http://h{n}.example/", page, "x", "y", "z") for n, page in enumerate(pages)]
    got = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, of string, wrapper string, shape string"))
    assert got.columns == ["page_id", "url", "html", "of", "wrapper", "shape", "text"]
    assert [r.text for r in got.orderBy("page_id").collect() if r.page_id != 4] == [t for t in pages.values() if t is not None]
    assert extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_notice_repeated_between_paragraphs_is_left_out(spark):
    page = "<article><h1>Head {0}</h1><p>First {0}</p><p>Sign up for our letter</p><p>Second {0}</p></article>"
    got = extraction.extract_text(spark.createDataFrame([(n, "http://h.example/", page.format(n)) for n in range(8)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {n: f"Head {n}\nFirst {n}\nSecond {n}" for n in range(8)}


@pytest.mark.parametrize("revised", [False, True])
def test_block_of_one_article_stays_however_often_it_was_crawled(spark, revised):
    page = "<div>Our site</div><article><h1>Head {0}</h1><p>First {0}{1}</p><blockquote class=q{0}>Quote {0}</blockquote></article>"
    pages = [(3 * n + k, "http://h.example/", page.format(n, f" edit {k}" * revised)) for n in range(6) for k in range(3)]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {3 * n + k: f"Head {n}\nFirst {n}{f' edit {k}' * revised}\nQuote {n}" for n in range(6) for k in range(3)}


@pytest.mark.parametrize("edges", [
    [], [(1, 1), (None, 2)], [(5, 1), (7, 1), (1, 9), (9, 1)], [(n, n + 1) for n in range(40)], [(3, 1), (3, 2), (8, 9), (9, 7), (-4, 8)],
    [(random.Random(n).randrange(90), random.Random(n + 99).randrange(90)) for n in range(70)]])
def test_components_are_those_of_merging_edge_by_edge(spark, edges):
    real = [(a, b) for a, b in edges if None not in (a, b) and a != b]
    group = {n: n for edge in real for n in edge}
    for a, b in real:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    same(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect(), list(group.items()))


def test_vector_links_match_all_pairs(spark):
    random_numbers = np.random.default_rng(1)
    centres = random_numbers.standard_normal((40, 16))
    rows = [(n, (centres[n % 40] + 0.05 * random_numbers.standard_normal(16)).tolist(), n % 2) for n in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 1), (402, [0.0] * 16, 1), (403, [math.nan] * 16, 1), (404, rows[0][1], None), (405, [None] * 16, 0)]
    good = [r for r in rows if r[0] <= 400]
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    want = {r[0]: int(near[k].sum()) - 1 for k, r in enumerate(good)}
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {n: got[n].n_links for n in want} == want
    assert all(got[n].n_links == 0 and got[n].kept for n in range(401, 406))


@pytest.mark.parametrize("spread", [0.02, 0.1])
def test_large_crowd_of_different_near_vectors_is_linked(spark, spread):
    random_numbers = np.random.default_rng(2)
    units = random_numbers.standard_normal(64) + spread * random_numbers.standard_normal((5000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    rows = [(n, v.tolist(), 1) for n, v in enumerate(units)]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[n].n_links for n in range(len(units))] == want.tolist()
    assert [n for n in got if got[n].kept] == [0]


def test_languages_of_few_often_repeated_texts_get_profiles(spark):
    texts = [(f"l{n}", f"words of language {chr(97 + n)}") for n in range(20)] + [("l20", str(n)) for n in range(200)] + [("l20", "one")]
    once, often = (languages.language_profiles(spark.createDataFrame(rows, "lang string, text string"), most_documents=5)
                   for rows in (texts, texts * 50))
    assert set(once) == set(often) == {f"l{n}" for n in range(21)}
    assert all((once[name] == often[name]).all() for name in once)


def test_languages_and_toxicity_on_held_out_documents(spark, sf_medium):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    found = [r for r in languages.document_languages(spark, sf_medium).collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.98 * len(found)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    found = [r for r in toxicity.document_toxicity(spark, sf_medium).collect() if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in found) >= 0.93 * len(found)


def test_misspelt_terms_match_within_one_edit():
    trie = toxicity.FuzzyTrie(["idiot", "clown*", "scum"])  # stand-ins for a learned lexicon
    for word, want in {"idiot": {0: 0}, "idot": {0: 1}, "1diot": {0: 1}, "idioot": {0: 1}, "idt": {}, "clownish": {1: 0},
                       "clwnish": {1: 1}, "scam": {}, "scum": {2: 0}}.items():
        assert trie.match(word) == want, word
