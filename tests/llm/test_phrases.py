import duckdb
import pytest

from credrisk.llm import phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(text, lang) for _, text, lang, *_ in rows])
    return con.execute(phrases.COLLOCATIONS_SQL).fetchall()


@pytest.mark.parametrize("part", [phrases.PART_BYTES, 100])
def test_equals_its_statement(docs, rows, monkeypatch, part):
    monkeypatch.setattr(phrases, "PART_BYTES", part)
    monkeypatch.setattr(phrases, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(phrases, "PENDING", 50)
    found = phrases.collocations(docs)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows)) != []


def test_windows_keep_every_word_and_what_follows(monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 7)
    data = b"ab cd  efghijklmnop\nqr s t uv "
    found = list(phrases.windows(data))
    assert b"".join(window[:own] for window, own in found) == data
    for window, own in found:
        assert len(window[own:].split()) >= 2 or data.endswith(window)


def test_no_rows(no_docs):
    assert phrases.collocations(no_docs).count() == 0
