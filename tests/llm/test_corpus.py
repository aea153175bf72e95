"""The text operators on small made-up rows, odd ones included, against plain Python."""

import gc
import os
import random
import tracemalloc

import numpy as np
import pytest

from metroflow.llm import edits, jaccard_join, language_id, lattice_lm, line_dedup, piece_codec, quality_rules, source_mix, token_counts, token_files, vector_dedup
from metroflow.llm.components import components

VOCABULARIES = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\n", "a", "a  b ", " \nx\n y", "Über ☃ 日本語\t<s>", "The end. " * 3000, "no\x00thing"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, n):
    r = random.Random(seed)
    return [r.choice("ab cd ef gh ij kl mn op qr st".split()) + r.choice("uvwxyz") for _ in range(n)]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], DOCS)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 140)}


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    file = f"{VOCABULARIES}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    for row in piece_codec.encode_documents(_docs(spark, ODD).withColumnRenamed("lang", "ids"), file).collect():
        expected = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected)


def test_token_files_give_back_any_token():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 300, np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert all(token_files.unpack(levels, i, i + 1)[0] == ids[i] for i in range(len(ids)))
    assert (token_files.unpack(levels, 511, 1030) == ids[511:1030]).all()


def test_token_files_equal_the_library(spark, scratch):
    from tokenizers import Tokenizer

    file, folder = f"{VOCABULARIES}/word_bpe_49k.json", f"{scratch}/ids"
    os.makedirs(folder)
    files = spark.createDataFrame(token_files.write_documents(_docs(spark, ODD), file, folder).toPandas())
    library, start = Tokenizer.from_file(file), 0
    for row in token_files.read_documents(spark, token_files.add_starts(files), folder).orderBy("doc_id").collect():
        n = len(library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids) + 1
        assert (row.start, row.n_tokens) == (start, n)
        start += n


def test_jaccard_components_equal_brute_force(spark):
    base = _words(1, 120)
    texts = ODD + [" ".join(base)] * 2 + [" ".join(_words(9, k) + base[k:]) for k in (1, 2, 3, 5, 9, 30)] + [" ".join(base[k:]) for k in range(12)] + ["a b", "A b"]
    sets = [set(s.tolist()) for s in jaccard_join.shingle_sets([t or "" for t in texts], 3)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link(_docs(spark, texts), 3, 90).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_lines_go_once(spark):
    same, near = "one two three four five six", "One two three: four five six!"
    docs = _docs(spark, [f"{same}\nshort\nfirst of its own kind here", f"{near}\nshort", None, f"{same}\n{same}", ""])
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [rows[i].text for i in range(5)] == ["one two three four five six\nshort\nfirst of its own kind here", "", None, "", ""]
    assert [rows[i].n_dropped for i in range(5)] == [0, 2, 0, 2, 0]


def test_lines_that_differ_in_numbers_and_marks_stay(spark):
    texts = ["1 2 3 4\n50 60 70 80\n1 2 3 4\n( 1 + 2 ) * 3", "50 60 70 80\n9 9 9 9\n( 8 - 2 ) / 3"]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    assert rows == {0: "1 2 3 4\n50 60 70 80\n( 1 + 2 ) * 3", 1: "9 9 9 9\n( 8 - 2 ) / 3"}


def test_lines_with_a_few_other_words_are_one(spark):
    line = _words(4, 40)
    changed = [" ".join(line[:k] + ["other", "words"] + line[k + 2 :]) for k in range(0, 38, 4)]
    own = [" ".join(_words(seed, 40)) for seed in range(20, 30)]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(_docs(spark, [" ".join(line), *changed, *own])).collect()}
    assert [i for i, r in rows.items() if not r.n_dropped and i <= len(changed)] == [0]
    assert all(rows[i].text == text for i, text in enumerate(own, len(changed) + 1))


def test_short_lines_with_a_misspelt_word_are_one(spark):
    # Made up for the test, misspelt on purpose.
    lines = ["please read these terms carefully", "subscribe to our weekly newsletter", "posted in travel and leisure today", "click here to see more photos"]
    texts = ["\n".join(lines), "\n".join(x.replace("re", "er").replace("ee", "e").replace("wsl", "wls") for x in lines), "nothing like the others here"]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "", 2: texts[2]}


@pytest.mark.parametrize("n_words", [5, 15, 60, 120, 300])
def test_lines_with_words_replaced_all_over_are_found_at_every_length(spark, n_words):
    # Made-up lines; an eighth of the words of each copy is replaced, evenly along the line.
    r, texts = random.Random(n_words), []
    for _ in range(40):
        line = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(3, 9))) for _ in range(n_words)]
        copy = list(line)
        for k in range(r.randrange(min(8, n_words)), n_words, 8):
            copy[k] = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=len(copy[k])))
        texts += [" ".join(line), " ".join(copy)]
    rows = {x.doc_id: x.n_dropped for x in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    near = [k for k in range(0, 80, 2) if edits.within(texts[k], texts[k + 1], int(0.2 * max(len(texts[k]), len(texts[k + 1]))))]
    assert sum(rows[k + 1] for k in near) >= 0.9 * len(near) > 20
    assert not any(rows[k] for k in range(0, 80, 2))


def test_every_line_of_a_crowded_block_is_compared(spark):
    r = random.Random(5)
    short, long = (lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=2))), (lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=20)))
    base = [long() for _ in range(16)] + [short() for _ in range(60)]
    # All are near the first line, and hardly any near another.
    texts = [" ".join(base)]
    for _ in range(200):
        changed = r.sample(range(16), 4)
        texts.append(" ".join(long() if k in changed else w for k, w in enumerate(base)))
    rows = line_dedup.dedup_lines(_docs(spark, texts)).collect()
    assert [r.doc_id for r in rows if not r.n_dropped] == [0]


def test_lines_of_few_words_go_too(spark):
    # Made up for the test.
    texts = ["版权所有,未经许可不得转载本网站的任何内容\n\nAll rights reserved.\nPage 1", "版权所有,未经许可不得转载本网站的所有内容\n\nAll rights reserved.\nPage 2"]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "\nPage 2"}


def test_quality_counts(spark):
    text = "a b c a b c\nx # y\nx # y\n\n"
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    rows = quality_rules.quality(_docs(spark, [text, " ".join(_words(2, 80)), None]), labels).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:7] == (12, 12, 2, 1, 12, True)
    assert (rows[1].n_words, rows[2].n_words, rows[2].kept) == (80, 0, False)


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), None, ["a", "b", None][i % 3], 0) for i in range(3000)]
    taken = {}
    mixed = source_mix.mix(spark.createDataFrame(rows, DOCS)).collect()
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken.setdefault(r.source, [r.target, 0])[1] += r.copies * r.size
    assert len(mixed) == 3000 and all(abs(got - target) <= 50 for target, got in taken.values())
    assert abs(sum(t for t, _ in taken.values()) - sum(r.size for r in mixed)) < 1


def test_lattice_sums_all_segmentations():
    lattice = lattice_lm.Lattice([b" a", b" ", b"a", b"b", b"ab"], np.log([0.1, 0.2, 0.3, 0.2, 0.2]))
    expected = [0.1 * 0.2 + 0.2 * 0.3 * 0.2 + 0.2 * 0.2, 0.1 + 0.2 * 0.3]
    assert np.allclose(np.exp(lattice.log_probabilities([b" ab", b" a"])), expected)


def test_scores_cover_odd_texts(spark):
    rows = lattice_lm.score(_docs(spark, ODD), f"{VOCABULARIES}/piece_bpe_32k.model").collect()
    assert len(rows) == len(ODD) and all(np.isfinite([r.score, r.base_score]).all() and r.score < 0 for r in rows)


def test_tokens_fall_to_the_section_that_holds_most():
    assert token_counts.attribute(np.array([2, 6, 7]), np.array([3, 7])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([2, 6]), np.array([4, 6])).tolist() == [2, 0]


def _distance(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        new = [i]
        for j, b in enumerate(y, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return row[-1]


def test_edit_distance_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(2000):
        x, y = ("".join(draw.choices("ab ", k=draw.randint(0, 12))) for _ in range(2))
        assert [edits.within(x, y, most) for most in range(13)] == [_distance(x, y) <= most for most in range(13)]


def test_line_tokens_add_up(spark):
    for r in token_counts.count_tokens(_docs(spark, ODD), f"{VOCABULARIES}/byte_bpe_50k.tiktoken").collect():
        assert sum(r.line_tokens) == r.n_tokens


def test_scores_do_not_depend_on_named_languages(spark):
    docs = spark.createDataFrame([(i, " ".join(_words(i, 20)), f"l{i % 6}", "s", 0) for i in range(60)], DOCS)
    file = f"{VOCABULARIES}/piece_bpe_32k.model"
    named, bare = ({r.doc_id: r.score for r in lattice_lm.score(d, file).collect()} for d in (docs, docs.drop("lang")))
    assert named.keys() == bare.keys() and all(np.isclose(named[k], bare[k]) for k in named)


def test_scores_are_those_of_the_lattice(spark):
    # A word that is most of the corpus scores no better than the pieces it is made of.
    docs = _docs(spark, ["qzxj"] * 40 + ["qzxj qzxj", "", "jxzq"])
    rows = {r.doc_id: r.score for r in lattice_lm.score(docs, f"{VOCABULARIES}/piece_bpe_32k.model").collect()}
    word = rows[0] - rows[41]
    assert np.isclose(rows[40] - rows[41], 2 * word) and word < np.log10(0.05)


def test_language_from_text_and_evidence(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20
    model = language_id.train(spark.createDataFrame(texts, "text string, lang string"))
    rows = [(0, "the dog and cat", None, None, None, None), (1, "die Katze und der Hund", "de", "de", "x.de", "x.de"), (2, None, None, None, None, None)]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string, site string"), model)
    assert [(r.language, r.accepted) for r in found.orderBy("doc_id").collect()][:2] == [("en", True), ("de", True)]
    assert not found.filter("doc_id = 2").first().accepted


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(3)
    centre = r.normal(size=(6, 16))
    data = np.concatenate([centre[r.integers(0, 6, 150)] + r.normal(scale=0.25, size=(150, 16)), centre[:1], centre[:1]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, v) for i, v in enumerate(odd)]
    units = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    links = units @ units.T >= 0.95
    found = {x.vec_id: x for x in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [found[i].n_links for i in range(len(data))] == (links.sum(1) - 1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(5))
    assert all(found[a].component_id == found[b].component_id for a, b in zip(*np.nonzero(links)))


def test_rare_languages_are_told_too(spark):
    # Made-up languages, each with words of its own; the last has the fewest texts.
    r = random.Random(3)
    words = [["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for _ in range(45)]
    texts = [(" ".join(own), f"l{k:02}") for k, own in enumerate(words) for _ in range(1 if k == 44 else 2)]
    model = language_id.train(spark.createDataFrame(texts, "text string, lang string"))
    rows = [(k, " ".join(words[k][::-1]), None, None, "x.org", "x.org") for k in (0, 20, 44)]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string, site string"), model)
    assert {r.doc_id: (r.language, r.accepted) for r in found.collect()} == {k: (f"l{k:02}", True) for k in (0, 20, 44)}


@pytest.mark.parametrize("job", ["near", "lines", "mix", "quality"])
def test_empty_tables(spark, job):
    docs = _docs(spark, ["x"]).limit(0)
    run = {
        "near": lambda: jaccard_join.link(docs), "lines": lambda: line_dedup.dedup_lines(docs), "mix": lambda: source_mix.mix(docs),
        "quality": lambda: quality_rules.quality(docs, spark.createDataFrame([], "doc_id long, quality int")),
    }
    assert run[job]().count() == 0


def test_groups_over_many_slices_equal_one_slice(spark, monkeypatch):
    base, texts = _words(1, 60), []
    r = random.Random(8)
    # One group of near copies, and pairs of copies that share parts with it but too few to link.
    for _ in range(60):
        k = r.randrange(50)
        texts.append(" ".join(base[:k] + _words(r.random(), 1) + base[k + 1 :]))
    texts += [" ".join(_words(9, k) + base[k:] + _words(r.random(), 1)) for k in range(6, 60, 8) for _ in range(2)]
    whole = {x.doc_id: x.component_id for x in jaccard_join.link(_docs(spark, texts), 3, 80).collect()}
    monkeypatch.setattr(jaccard_join, "SLICE", 400)
    assert {x.doc_id: x.component_id for x in jaccard_join.link(_docs(spark, texts), 3, 80).collect()} == whole
    assert 1 < len(set(whole.values())) < 30


def test_pieces_of_random_texts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    file = f"{VOCABULARIES}/piece_bpe_32k.model"
    library, codec, r = SentencePieceProcessor(model_file=file), piece_codec.PieceCodec(file), random.Random(2)
    texts = ["".join(r.choices(["x", "the", "É", " ", "  ", "\u2581", "\n", ".", "7", "日", "\t"], k=r.randint(0, 9))) for _ in range(20_000)]
    for text, ids in zip(texts, library.encode(texts)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, repr(text)


def test_word_ids_of_random_texts_equal_the_library():
    from tokenizers import Tokenizer

    file = f"{VOCABULARIES}/word_bpe_49k.json"
    library, encoder, r = Tokenizer.from_file(file), token_files.WordEncoder(file), random.Random(4)
    letters = [*"abzABZ", *map(chr, range(0xA0, 0x180)), "İ", "ß", "日", "\u0307", " ", " ", ",", ".", "!", "'", "1"]
    texts = ["".join(r.choices(letters, k=r.randint(0, 9))) for _ in range(20_000)]
    for text, code, ids in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(code, encoder.kind).tolist() == ids.ids, repr(text)


def test_long_documents_are_likelier_in_a_mix(spark):
    # Source "a" is cut to two thirds; one document is longer than all that its source may take.
    rows = [(i, " ".join(["w"] * (10 if i % 4 else 90)), None, "ab"[i % 8 > 3], 0) for i in range(4000)]
    rows += [(5000 + i, " ".join(["w"] * (3 if i else 4000)), None, "c", 0) for i in range(900)]
    mixed = source_mix.mix(spark.createDataFrame(rows, DOCS), weights=(2, 4, 1)).collect()
    share = {size: np.mean([r.copies for r in mixed if r.source == "a" and r.size == size]) for size in (10, 90)}
    assert share[10] < share[90] <= 1
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 90


def test_repeated_documents_keep_columns_of_any_name(spark):
    docs = _docs(spark, ["a b", None, "", "c d e"]).selectExpr("*", "7 as copies", "8 as size", "'x' as target")
    found = source_mix.repeat_documents(docs)
    assert found.columns == docs.columns and {r.copies for r in found.collect()} == {7}


def test_a_text_does_not_vote_for_itself(spark):
    model = language_id.train(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string"))
    text, schema = "the cat and die Katze", "doc_id long, text string, declared string, suffix string, host string, site string"
    alone, hosted = (
        language_id.identify(spark.createDataFrame([(0, text, None, None, host, None), (1, "der Hund", None, None, None, None)], schema), model).filter("doc_id = 0").first()
        for host in (None, "x.org")
    )
    assert np.isclose(alone.probability, hosted.probability)


def test_texts_without_neighbours_stay_where_they_are(spark):
    docs = _docs(spark, ["a b c", "d e f", "g h i"]).selectExpr("doc_id as id", "text")
    placed = spark.createDataFrame([(1, 0)], "id long, component long")
    found = jaccard_join._texts_of(docs, placed)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.id for r in found.collect()] == [1] and "LeftSemi" in plan and "strategy=broadcast" in plan


def test_lines_of_too_different_length_are_never_fetched(spark, monkeypatch):
    line = " ".join(_words(31, 30))
    near, counts = line.replace(line.split()[4], "other", 1), {}

    def counted(session, rows, job, keep=line_dedup.stored):
        rows = keep(session, rows, job)
        counts.setdefault(job, []).append(rows.count())
        return rows

    monkeypatch.setattr(line_dedup, "stored", counted)
    rows = {r.doc_id: r.n_dropped for r in line_dedup.dedup_lines(_docs(spark, [line, f"{line} {line}", near])).collect()}
    assert list(rows.values()) == [0, 0, 1]
    assert counts["line_pairs"][0] == 1 and counts["line_texts"][0] == 2


def test_unlike_lines_of_common_words_are_never_fetched(spark, monkeypatch):
    r, words, counts = random.Random(8), _words(32, 60), {}

    def counted(session, rows, job, keep=line_dedup.stored):
        rows = keep(session, rows, job)
        counts.setdefault(job, []).append(rows.count())
        return rows

    monkeypatch.setattr(line_dedup, "stored", counted)
    texts = ["\n".join(" ".join(r.choices(words, k=20)) for _ in range(20)) for _ in range(20)]
    assert not any(x.n_dropped for x in line_dedup.dedup_lines(_docs(spark, texts)).collect())
    assert counts["line_pairs"][0] < 400


def test_pairs_in_a_crowded_block_are_compared_or_left_for_later():
    r = np.random.default_rng(3)
    members = np.zeros(700, line_dedup._MEMBER)
    kinds = r.integers(0, 256, (3, line_dedup.ORDERINGS // 2), np.uint8)
    sketch = kinds[r.integers(0, 3, 700)]
    sketch = np.where(r.random(sketch.shape) < r.random((700, 1)) * 0.3, r.integers(0, 256, sketch.shape, np.uint8), sketch)
    members["sketch"], members["size"], members["key"] = sketch.view(np.uint64), np.sort(r.integers(80, 100, 700)), np.arange(700)
    x, y, left = line_dedup._candidates(members, 5)
    found, later = set(zip(np.minimum(x, y).tolist(), np.maximum(x, y).tolist())), set(left.tolist())
    four = np.stack([sketch >> 4, sketch & 15], axis=2).reshape(700, -1)
    sizes = members["size"].astype(int)
    least = np.where(sizes > line_dedup.LONG_SIZE, line_dedup.LONG_LEAST_ALIKE, line_dedup.LEAST_ALIKE)
    wanted = [(a, b) for a in range(700) for b in range(a + 1, 700) if sizes[b] - sizes[a] <= 5 and (four[a] == four[b]).sum() >= least[a]]
    assert later and len(found) < len(wanted)
    assert all(pair in found or later.issuperset(pair) for pair in wanted)


def test_a_filter_on_cleaned_texts_does_not_clean_them_twice(spark):
    cleaned = line_dedup.dedup_lines(_docs(spark, ["a b", "a b\nc"])).filter("n_dropped = 0 or text <> ''")
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in cleaned.collect()} == {0: "a b", 1: "c"}


def test_set_search_takes_no_object_for_each_element():
    sets = [np.arange(k * 20_000, (k + 1) * 20_000, dtype=np.uint64) for k in range(10)]
    sets.append(np.concatenate([sets[3][:19_000], np.arange(10**6, 10**6 + 500, dtype=np.uint64)]))
    gc.collect()
    tracemalloc.start()
    links = jaccard_join.search(sets, len(sets), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(3, 10)] and peak < 120 * sum(map(len, sets))


def test_a_crowded_block_of_unlike_lines_is_compared_many_at_a_time(monkeypatch):
    r, calls = np.random.default_rng(4), []
    members = np.zeros(700, line_dedup._MEMBER)
    sketch = r.integers(0, 256, (700, line_dedup.ORDERINGS // 2), np.uint8)
    sketch[1::7, :12] = sketch[::7, :12]
    members["sketch"], members["size"], members["key"] = sketch.view(np.uint64), np.sort(r.integers(80, 100, 700)), np.arange(700)
    monkeypatch.setattr(line_dedup, "_alike", lambda x, y, alike=line_dedup._alike: calls.append(1) or alike(x, y))
    x, y, left = line_dedup._candidates(members, 5)
    assert set(zip(x.tolist(), y.tolist())) >= {(k, k + 1) for k in range(0, 700, 7)} and not len(left) and len(calls) < 70


def test_edit_distance_equals_the_whole_table(monkeypatch):
    monkeypatch.setattr(edits, "CHECKED", 1)
    r = random.Random(6)
    for _ in range(1500):
        x = [r.choice(["a", "b", "ab", "c"]) for _ in range(r.randrange(12))]
        y = [w for w in x if r.random() < 0.8]
        y.insert(r.randrange(len(y) + 1), r.choice(["a", "cb", "", "ba"]))
        x, y = " ".join(x), " ".join(y if r.random() < 0.8 else y[::-1])
        d = _distance(x, y)
        assert edits.within(x, y, d) and edits.within(x, y, d + 1) and not (d and edits.within(x, y, d - 1))


def test_documents_with_only_phrases_in_common_are_not_sent_to_all_slices(spark, monkeypatch):
    phrase, counts = _words(50, 12), {}

    def counted(session, rows, job, keep=jaccard_join.stored):
        rows = keep(session, rows, job)
        counts.setdefault(job, []).append(rows.count())
        return rows

    monkeypatch.setattr(jaccard_join, "stored", counted)
    monkeypatch.setattr(jaccard_join, "SLICE", 300)
    texts = [" ".join(phrase + [f"{w}{k}" for w in _words(k, 30)]) for k in range(40)]
    found = {r.doc_id: r.component_id for r in jaccard_join.link(_docs(spark, texts), 3, 80).collect()}
    assert found == {k: k for k in range(40)}
    assert counts["neighbourhoods"][0] > 30 and counts["sets_apart"] == [0]


def test_language_scores_hold_the_triples_of_one_text_at_a_time():
    texts = [" ".join(_words(k, 1000)) for k in range(200)] + [None, ""]
    weights = np.random.default_rng(1).random((3, int(max(language_id._triples(t).max() for t in texts[:200])) + 1))
    tracemalloc.start()
    sizes, scores = language_id._score(texts, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [len(language_id._triples(t)) for t in texts] and scores.shape == (202, 3)
    assert peak < sum(language_id._triples(t).nbytes for t in texts) / 2
