"""Operators that judge or rewrite single documents, on small made-up texts."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from flightbook.llm import language_id, personal_data, quality_rules, toxicity, warc_derivatives

ODD = [None, "", " \n\t ", "?!", "a", "a b a b a b", "x\ny\nx\n\n x", "word " * 3000]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def test_text_statistics_equal_a_plain_count(spark):
    texts = [*ODD, "one two three four one two three # * one two", "a a a a b a a a"]
    rows = quality_rules.text_statistics(frame(spark, texts)).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_distances_and_determinants_equal_numpy(spark):
    rng = np.random.default_rng(6)
    parts, rows, want = list(quality_rules.PARTS), [], []
    for i in range(20):
        n_words, word_chars = 60 + 10 * i, 300 + 70 * i
        values, centre, factor = rng.random(5), rng.random(5), rng.random((5, 5))
        covariance = factor @ factor.T
        noise = [0.25 / n_words, 1 / word_chars, 3 / n_words, 0.25 / word_chars, 1 / word_chars]
        matrix, gap = covariance + np.diag(noise), values - centre
        want.append((gap @ np.linalg.inv(matrix) @ gap, np.linalg.det(matrix)))
        rows.append([i, n_words, word_chars, *map(float, [*values, *centre, *(covariance[k] for k in quality_rules.UPPER)])])
    columns = ", ".join(f"{c} double" for c in [*parts, *quality_rules.ESTIMATES])
    found = quality_rules._with_distance(spark.createDataFrame(rows, f"i int, n_words long, word_chars long, {columns}"))
    assert np.allclose([(r.distance, r.determinant) for r in found.orderBy("i").collect()], want, rtol=1e-6)


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(500)]
    prose = [" ".join(rng.choice(vocabulary, 120)) for _ in range(300)]
    junk = [" ".join(w + "###" for w in rng.choice(vocabulary, 120)) for _ in range(5)]
    texts = prose + junk + ODD
    docs = frame(spark, texts, lang=["en"] * 250 + [None] * (len(texts) - 250), source=["s"] * len(texts))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert len(kept) == len(texts)
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, len(texts)))
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_quality_rejects_mild_outliers_of_uniform_prose(spark):
    rng = np.random.default_rng(6)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(3000)]
    prose = [rng.choice(vocabulary, 200).tolist() for _ in range(300)]
    few = [w + "#" * (i < 2) for i, w in enumerate(prose[0])]
    symbols = [w + "#" * (i % 8 == 0) for i, w in enumerate(prose[1])]  # about two characters in a hundred
    repeats = prose[2][:155] + prose[2][:45]  # 45 words in a hundred, less than the plain limit allows
    docs = frame(spark, [" ".join(x) for x in [*prose, few, symbols, repeats]], lang=["en"] * 303, source=["s"] * 303)
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert all(rows[i].kept for i in range(301))
    assert not any(rows[i].kept or rows[i].base_failed for i in (301, 302))


def test_one_more_document_does_not_flip_a_source(spark):
    rng = np.random.default_rng(11)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(3000)]
    prose = [" ".join(rng.choice(vocabulary, 150)) for _ in range(800)]
    # A source whose texts carry far more marks than the rest of its language.
    marked = [" ".join(w + "!" * (i % 6 == 0) for i, w in enumerate(rng.choice(vocabulary, 150))) for _ in range(201)]
    verdicts = []
    for n in (199, 200, 201):
        docs = frame(spark, prose + marked[:n], lang=["en"] * (800 + n), source=["a"] * 800 + ["b"] * n)
        rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
        assert all(rows[i].kept for i in range(800))
        verdicts.append([(rows[800 + i].kept, rows[800 + i].distance) for i in range(199)])
    for fewer, more in zip(verdicts, verdicts[1:]):
        assert sum(a[0] != b[0] for a, b in zip(fewer, more, strict=True)) <= 4
        assert np.allclose([a[1] for a in fewer], [b[1] for b in more], rtol=0.15)


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rng = np.random.default_rng(5)
    words = {"en": "the of and to in is that for it was".split(), "de": "der die und das ist nicht mit ein zu den".split()}
    langs = ["en", "de"] * 60
    docs = frame(spark, [" ".join(rng.choice(words[x], 20)) for x in langs], lang=langs)
    model = language_id.train(docs)
    asked = frame(spark, [None, "", "12 ?!", "that was for the", "das ist nicht ein"], score=["clash"] * 5)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.detect(asked, model).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert found[3][0] == "en" and found[4][0] == "de" and 0.5 < found[3][1] <= 1
    nothing = language_id.detect(asked, language_id.train(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_grammar_rewrites_denied_quoted_and_aimed_insults():
    def run(*symbols):
        state, out = toxicity.GRAMMAR.start, []
        for s in symbols:
            state, written = toxicity.GRAMMAR.step(state, s)
            out.append(written)
        return out

    assert run("plain", "insult") == ["plain", "insult"]
    assert run("negation", "plain", "insult")[-1] == "denied"
    assert run("report", *["plain"] * 6, "insult")[-1] == "quoted"
    assert run("target", "plain", "insult")[-1] == "aimed"
    assert run("target", *["plain"] * 3, "insult")[-1] == "insult"
    assert run("report", "colon", "insult")[-1] == "quoted"
    assert run("negation", "colon", "insult")[-1] == "insult"
    assert run("threat", "target") == ["threat", "aimed"] and run("object", "threat")[-1] == "aimed"
    assert run("negation", "threat", "target")[1:] == ["denied", "target"]
    assert run("report", "threat", "target")[1:] == ["quoted", "target"]
    assert run("speaker", "plain", "harm", "target")[2:] == ["threat", "aimed"]
    assert run("plain", "harm", "target")[1:] == ["harm", "target"]

    # The composed machine equals one pass after another over the whole clause.
    def near(symbols, opener, becomes, reach=toxicity.REACH):
        left, out = 0, []
        for s in symbols:
            if s == opener or left and s in becomes:
                left, s = reach, becomes.get(s, s) if s != opener else s
            else:
                left = 0 if s == "colon" else max(left - 1, 0)
            out.append(s)
        return out

    rng = np.random.default_rng(4)
    words = ["plain", "insult", "harm", "threat", "speaker", "target", "negation", "report", "object", "colon"]
    for _ in range(2000):
        clause = rng.choice(words, rng.integers(0, 12)).tolist()
        want = near(clause, "speaker", {"harm": "threat"}, toxicity.SPEAKER_REACH)
        told = want.index("report") if "report" in want else len(want)
        want = want[:told] + ["quoted" if s in ("insult", "threat") else s for s in want[told:]]
        want = near(want, "negation", {"insult": "denied", "threat": "denied"})
        want = near(near(want, "object", {"threat": "aimed"}), "threat", {"target": "aimed"})
        assert run(*clause) == near(want, "target", {"insult": "aimed"})


def test_toxic_words_are_learned_from_labels(spark):
    rng = np.random.default_rng(9)
    plain = [f"{a}{b}" for a in "klmn" for b in ("ar", "es", "it", "op")]
    # "grumzel" and "flonk" are made up to play insults.
    texts = [" ".join([*rng.choice(plain, 15), *(["grumzel", "flonk"] if i % 4 == 0 else [])]) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in scores)
    # Made-up threats and insults; no label shows a threat or reported speech.
    asked = ["I will kill you", "I will never kill you", "he said: I will kill you", "ich werde dich töten", "kar les",
             "grumzel flonk", "he said: grumzel flonk"]
    threat, denied, quoted, german, plain_text, insult, told = (
        r.score for r in sorted(toxicity.score(frame(spark, asked), model).collect()))
    assert min(threat, german) >= 0.3 > max(denied, quoted, plain_text) and told < insult
    harmless = ["Our team will beat you next Sunday", "The sun can burn you", "A cold may hurt them"]
    assert all(r.score < 0.3 for r in toxicity.score(frame(spark, harmless), model).collect())
    odd = toxicity.score(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.3 for r in odd)
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).count() == 400


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]


def test_base_spans_equal_plain_patterns():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("a@.b-12 +é"), rng.integers(0, 40)))
        want = [(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text)
                if k == 0 or all(int(x) <= 255 for x in m.group().split("."))]
        assert [s for s in personal_data.base_spans(text) if s[0] < 2] == want


def test_personal_data_is_found_and_redacted(spark):
    # Made-up contact data and a test card number.
    text = "é mail jo.doe@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1."
    docs = frame(spark, [text, *ODD, "1" * 100_000, "a@" * 50_000])
    potentials = personal_data.estimate_potentials(docs)
    spans = {r.doc_id: r.base_spans for r in personal_data.find_personal_data(docs, potentials).collect()}
    assert [x.split(":")[0] for x in spans[0].split(",")] == ["email", "ip", "card", "phone"]
    assert set(spans.values()) == {spans[0], ""}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, potentials).collect()}
    assert clean[0] == "é mail [email] or [phone], card [card], host [ip]."
    assert [clean[i + 1] for i in range(len(ODD))] == ODD


def test_distant_equal_words_share_their_label():
    agree = np.log(np.where(np.eye(5) > 0, 4.0, 0.01))
    evidence = np.log(np.where(np.eye(5) > 0, 0.999, 0.00025))
    evidence[0] = np.log([0.96, 0.01, 0.01, 0.01, 0.01])
    chance = personal_data._marginals(evidence[[3, 0, 0]], np.array([[0, 2, 0]]),
                                      personal_data.Potentials(np.zeros((5, 5)), agree))
    assert chance[2, 3] > 0.5 and chance[1, 0] > 0.9


def test_message_passing_equals_all_labellings_on_a_tree():
    rng = np.random.default_rng(9)
    odds, p = rng.normal(size=(4, 5)), personal_data.Potentials(rng.normal(size=(5, 5)), np.zeros((5, 5)))
    p.chain += p.chain.T
    chance = np.zeros((4, 5))
    for labels in itertools.product(range(5), repeat=4):
        weight = np.exp(sum(odds[k, x] for k, x in enumerate(labels)) + sum(p.chain[x, y] for x, y in zip(labels, labels[1:])))
        chance[range(4), labels] += weight
    got = personal_data._marginals(odds, np.zeros((0, 3), np.int64), p)
    assert np.allclose(got, chance / chance.sum(axis=1, keepdims=True))


def test_the_field_finds_what_patterns_miss_and_leaves_clean_texts_alone(spark):
    # Made-up contact data; each text names what the patterns alone don't find.
    missed = {
        "Please phone 0555 010 9999 after six.": ["0555 010 9999"],
        "Reach me at +1 555-010-9999 or 555-010-8888 today.": ["555-010-8888"],
        "Her mail is jo.doe at example dot com these days.": ["jo.doe at example dot com"],
        "Ask jo(at)example(dot)org for it.": ["jo(at)example(dot)org"],
        "Call 555 010 7777. Nobody there? Then 555 010 7777 again.": ["555 010 7777", "555 010 7777"],
        "The card was 4111-1111-1111-1112, now blocked.": ["4111-1111-1111-1112"]}
    clean = ["On 2026-01-15 we sold 1500 of 25000 seats.", "Look at the dot in version 3.11.2 of 2024.",
             "Section 12.4.1, pages 100 200 300 and 400.",
             "\n".join(f"{k} 200 {k + 7}0" for k in range(110, 190)), "Order 7349523452 cost 1.234.567 in total.",
             'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"', "ISBN 978-3-16-148410-0 appeared 12/05/1999."]
    docs = frame(spark, [*missed, *clean, *ODD, *ODD])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.estimate_potentials(docs)).collect()}
    for k, (text, want) in enumerate(missed.items()):
        base, spans = (set(filter(None, x.split(","))) for x in (rows[k].base_spans, rows[k].spans))
        assert base <= spans
        added = sorted(tuple(map(int, s.split(":")[1:])) for s in spans - base)
        assert [text[a:b] for a, b in added] == want, text
    assert not any(rows[k].spans for k in range(len(missed), len(rows)))
    none = docs.limit(0)
    assert personal_data.find_personal_data(none, personal_data.estimate_potentials(none)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<p>a &amp; b<br>c</p><script>var x='</p>'</script><!-- no -->", "a & b\nc"), ("", ""), ("<b", ""),
    ("<script>never closed", "")])
def test_plain_text(page, text):
    assert warc_derivatives.plain_text(page) == text


def test_derivatives_refer_to_their_response(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<title>T</title><a href='/x'>x</a>"), (2, None, None)],
                                  "page_id long, url string, html string")
    rows = warc_derivatives.build_derivatives(pages).collect()
    assert sorted((r.page_id, r.record_type) for r in rows) == [
        (1, "conversion"), (1, "metadata"), (2, "conversion"), (2, "metadata")]
    for r in rows:
        head, block = r.record.split("\r\n\r\n", 1)
        assert f"WARC-Refers-To: {r.refers_to}" in head and f"Content-Length: {len(block.encode())}" in head
    assert len({r.refers_to for r in rows if r.page_id == 1}) == 1


def test_record_ids_differ_between_captures(spark):
    # Made-up captures of one unchanged page.
    page = ("http://a.example/", "<p>same</p>")
    pages = spark.createDataFrame([(1, *page), (2, *page)], "page_id long, url string, html string")
    rows = warc_derivatives.build_derivatives(pages).collect()
    assert len({r.record_id for r in rows}) == 4 and len({r.refers_to for r in rows}) == 2
    assert warc_derivatives.build_derivatives(pages.limit(0)).count() == 0


def test_headers_of_the_capture_are_carried_over(spark):
    # A made-up capture with all its headers.
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "<p>x</p>", "<urn:uuid:1>", "2024-05-06T07:08:09Z", "sha1:ABC", "Server: s\r\nETag: e")],
        "page_id long, url string, html string, rid string, day string, digest string, headers string")
    rows = warc_derivatives.build_derivatives(pages, record_id_col="rid", date_col="day", digest_col="digest",
                                              headers_col="headers").collect()
    for r in rows:
        head, block = r.record.split("\r\n\r\n", 1)
        assert r.refers_to == "<urn:uuid:1>" and "WARC-Date: 2024-05-06T07:08:09Z" in head
        assert "WARC-Source-Payload-Digest: sha1:ABC" in head
        assert r.record_type == "conversion" or "sourceHeader: Server: s\r\nsourceHeader: ETag: e\r\n" in block


def test_potentials_count_every_document(spark):
    # Made-up addresses in a few of many documents.
    few = spark.range(0, 20000, 2500).select(F.col("id").alias("doc_id"), F.lit("a@b.example +1 555 010 0199 a@b.example").alias("text"))
    many = spark.range(20000).where("id % 2500 > 0").select(F.col("id").alias("doc_id"), F.lit("No. 1").alias("text")).union(few)
    found, expected = personal_data.estimate_potentials(many), personal_data.estimate_potentials(few)
    assert (found.chain == expected.chain).all() and (found.skip == expected.skip).all()
