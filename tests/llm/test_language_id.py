"""Language identification: text, declared language and address each decide where the others don't."""

import random

from claimlens.llm import language_id

SYLLABLES = {"en": "the ing and er tion sh".split(), "de": "sch ung keit ü der ch".split(), "fr": "eau que é oi ment le".split()}


def text(rnd, lang, words=40):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=2)) for _ in range(words))


def test_evidence(spark):
    rnd = random.Random(8)
    labelled = spark.createDataFrame([(text(rnd, lang), lang.upper()) for lang in SYLLABLES for _ in range(40)] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language_id.fit(labelled)
    assert model.languages == ["de", "en", "fr"]
    rows = [(i, text(rnd, "de"), None, "host.de", "de") for i in range(60)]
    rows += [(100, text(rnd, "fr"), "en", "b.com", "com"), (101, "zzzz", "fr-CA", None, None), (102, None, "en", "b.com", "com"),
             (103, "漢字仮名" * 50, "en", "b.com", "com"), (104, "abc", None, "host.de", "de"), (100, text(rnd, "fr"), "en", "b.com", "com")]
    pages = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string").selectExpr("*", "1 AS evidence", "2 AS p0")
    found = language_id.identify(pages, model).collect()
    got = {r.id: r.lang for r in found}
    assert len(found) == len(rows)
    assert all(got[i] == "de" for i in range(60))
    assert (got[100], got[101], got[102], got[103], got[104]) == ("fr", "fr", None, None, "de")
    assert language_id.identify(pages.limit(0), model).count() == 0


def test_every_label_has_a_model(spark):
    rnd = random.Random(3)
    letters = {f"l{chr(97 + k // 26)}{chr(97 + k % 26)}": [chr(0x4E00 + 40 * k + i) for i in range(20)] for k in range(60)}
    write = lambda lang: " ".join("".join(rnd.choices(letters[lang], k=3)) for _ in range(30))
    rare = "lch"
    rows = [(write(lang), lang) for lang in letters for _ in range(2 if lang == rare else 20)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), sample=60, least=5)
    assert model.languages == sorted(letters)
    pages = spark.createDataFrame([(lang, write(lang)) for lang in letters], "id string, text string")
    found = language_id.identify(pages.selectExpr("*", "null AS declared", "null AS host", "null AS suffix"), model).collect()
    assert all(r.lang == r.id for r in found) and len(found) == len(letters)


def test_page_evidence(spark):
    html = "<!DOCTYPE html><html class=x lang='pt-BR'><script>var a='<p>no</p>';</script><!-- no --><p>Yes</p>"
    pages = spark.createDataFrame([(1, "HTTPS://u:p@Www.Ex.co.UK:80/a?b", html), (2, None, None)], "page_id long, url string, html string")
    got = {r.id: r for r in language_id.page_evidence(pages).collect()}
    assert (got[1].text.split(), got[1].declared, got[1].host, got[1].suffix) == (["Yes"], "pt-BR", "www.ex.co.uk", "uk")
    assert got[2].text == ""
