import pytest

from credrisk.llm import licences

COMMON = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]


def test_notices_are_found_whatever_their_spelling(spark):
    isc = dict(licences.NOTICES)["ISC"]
    rows = [(1, "RELEASED under the  MIT licence"), (2, "Some words.\r\nLicensed under CC BY-NC 4.0.\n"),
            (3, "Copyright (c) 2020 A. Holder\n\n" + isc.replace("\n", " ").upper()), (4, "the MIT License is short"),
            (5, None), (6, ""), (7, "...\n!!!"), (2, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame([(i, text, "old") for i, text in rows], "doc_id long, text string, licence string")
    found = licences.find_licences(docs, licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, "MIT", True, 1), (2, "CC-BY-NC-4.0", True, 2), (3, "ISC", True, 2)]
    assert licences.find_licences(docs.where("doc_id > 9"), licences.known_licences(spark)).count() == 0


@pytest.mark.parametrize("titled", [False, True])
def test_whole_texts_of_common_licences_are_found(spark, titled):
    texts = dict(licences.full_texts())
    title = {name: licences.TITLES[name][0] + "\n" if titled and name in licences.TITLES else "" for name in COMMON}
    rows = [(i, title[name] + "Copyright (c) 2021 A. Holder\n\n" + " \n".join(texts[name].split("\n")))
            for i, name in enumerate(COMMON)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    assert {(r.doc_id, r.licence) for r in found.where("whole_text").collect()} == set(enumerate(COMMON))


def test_terms_are_found_without_the_advice_after_them(spark):
    terms = dict(licences.full_texts())["GPL-3.0"].partition("How to Apply These Terms")[0]
    docs = spark.createDataFrame([(1, terms)], "doc_id long, text string")
    assert [r.licence for r in licences.find_licences(docs, licences.known_licences(spark)).collect()] == ["GPL-3.0"]
