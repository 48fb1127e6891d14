"""Line-first cleaning: measures against a plain count, and the verdicts."""

import re

from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS, PROSE
from wattmap.llm import lines, queries

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    solid = [x for x in text.split("\n") if re.search(WORD, x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(solid) - len(set(solid)), len(covered), failed


def test_measures_equal_plain_counts(spark):
    sf = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for r in queries.document_quality(spark, sf).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])


def test_odd_texts(odd_documents):
    found = lines.clean(odd_documents)
    rows = found.where("doc_id is not null").collect()
    assert found.count() == odd_documents.count() and {r["row"] for r in rows} == {"own"}
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain(ODD_TEXTS[r["doc_id"]])


def test_bad_lines_go_and_gutted_documents_fail(documents):
    menu = "Home | News | Sport | Weather | Contact us today"
    good, gutted = f"{PROSE}.\n{PROSE[::-1]}.\n{menu}", "\n".join([f"{PROSE}."] + [f"{menu} {i}" for i in range(12)])
    found = lines.clean(documents([good, gutted])).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [True, False]
    assert found[0]["clean_text"] == f"{PROSE}.\n{PROSE[::-1]}."


def test_boilerplate_phrases_in_running_text_stay(documents):
    article = f"{PROSE}, and those who read more about it {PROSE[::-1]}."
    short = "She wrote a blog in the evening and spread more joy."
    banner = "Click here to read more about our terms of use."
    filled = " ".join(["All rights reserved. Privacy policy. Terms of use."] * 4)
    found = lines.clean(documents([article, f"{article}\n{short}\n{banner}\n{filled}"])).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in found] == [article, f"{article}\n{short}"]
    assert found[0]["kept"]


def test_boilerplate_of_other_languages_goes(documents):
    prose = [
        "Au printemps, les habitants du village ont repeint ensemble la vieille école près de la rivière.",
        "Im Frühjahr haben die Leute im Dorf gemeinsam die alte Schule am Fluss neu gestrichen und gefeiert.",
        "En primavera, los vecinos del pueblo pintaron juntos la vieja escuela que está cerca del río.",
        "Wer weiterlesender Schüler ist, liest abends.",
    ]
    banners = [
        "Tous droits réservés. Mentions légales et politique de confidentialité.",
        "Alle Rechte vorbehalten. Es gilt unsere Datenschutzerklärung.",
        "Todos los derechos reservados. Lea también nuestro aviso legal.",
    ]
    lines_of = [x for pair in zip(prose, [*banners, ""]) for x in pair if x]
    found = lines.clean(documents(["\n".join(lines_of)])).first()
    assert found["clean_text"] == "\n".join(prose) and found["kept"]


def test_empty_table(documents):
    assert lines.clean(documents([])).count() == 0
