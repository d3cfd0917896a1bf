"""Language, pieces, token files, pseudonyms and page text, on small rows made for each test."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import language, main_text, pieces, pseudonyms, token_files

ODD_TEXTS = ["", None, " ", "\n\n a \t b   c", "日本語 текст 😀", "x" * 5000, " " * 40 + "q", "the   theee", "12.5% of ¹²", "a\r\n);\r b_c",
             "word " * 30_000]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_languages_of_held_out_documents(spark, small):
    found = language.predict_languages_query(spark, small)
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held_out = found.where("held_out").join(truth, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.99 * held_out.count() > 0
    assert found.where("not score between 0 and 1").isEmpty()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "das ist ein Haus und der Garten", "de"), (2, "this is the house and the garden", "en"),
                                  (3, None, "en"), (4, "12 %%%", None), (5, "the garden", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, profiles).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "en"}
    nothing = language.learn_profiles(docs.where("doc_id > 3"))
    assert nothing == {} and {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_pieces_equal_the_model_and_decode_exactly(spark, small, tokenizers):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").limit(200).collect()] + ODD_TEXTS
    model = pieces.PieceModel(path)
    encoded = model.encode(texts)
    assert [list(ids) for ids in encoded] == SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])
    assert [model.decode(ids) for ids in encoded] == [t or "" for t in texts]
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    result = pieces.encode_documents(docs, path)
    assert result.where("restored").count() == len(ODD_TEXTS)
    decoded = result.select("doc_id", pieces.decode_pieces(F.col("ids"), path)).collect()
    assert dict(map(tuple, decoded)) == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(7 * i % 97, text) for i, text in enumerate(ODD_TEXTS + ["Some MORE words, it's 1999"] * 30)] + [(3, "again"), (None, "no key"), (None, "none")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), path)
    stored = token_files.token_layout(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()
    start, expected = 0, []
    for key, text in sorted(((key, text or "") for key, text in rows), key=lambda row: (row[0] is not None, row)):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        expected.append((key, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, stored), key=lambda row: row[1]) == expected


def test_words_are_encoded_as_in_whole_texts(tokenizers):
    from tokenizers import Tokenizer
    texts = ODD_TEXTS[4:] + ["<|ENDOFTEXT|> a<|endoftext|>,B", "It's,fine. DON'T! (a), b", "ΑΣ, Ünder,\u0301 x²,y İs ﬁ,", "é,É. Ôö;ß?a b,c", ",a,b.c", "A\x1cB, c\xa0d,"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizers, name)
        whole, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
        if name.startswith("byte"):  # keeps case and spaces, so that only single words can agree
            assert not encoder.plain
            texts = ["Some", "some", "für", "a,b"]
        assert [list(np.frombuffer(ids, "<u4")[:-1]) for ids in encoder(texts)] == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_files_of_nothing(spark, tmp_path, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), os.path.join(tokenizers, "word_bpe_49k.json"))
    assert token_files.token_layout(token_files.read_token_files(spark, str(tmp_path / "ids"))).isEmpty()


def test_one_document_can_be_read_alone(spark, tmp_path, tokenizers):
    docs = spark.createDataFrame([(i, f"word{i} and more") for i in range(20)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, str(tmp_path / "ids"), os.path.join(tokenizers, "word_bpe_49k.json"))
    content = next(p.read_bytes() for p in (tmp_path / "ids/documents").glob("*.txt") if p.stat().st_size)
    dictionary = next(p.read_bytes() for p in (tmp_path / "ids/dictionary").glob("*.txt") if p.stat().st_size)[:-1]
    whole = list(token_files.read_documents(content, dictionary))
    assert list(token_files.read_documents(content, dictionary, [len(whole) - 1])) == whole[-1:]
    with pytest.raises(ValueError):
        next(token_files.read_documents(content, dictionary + b"x"))


# The personal data below is made up for the test.
PERSONAL = {
    "4111 1111 1111 1111": True, "9807915762804490": True, "jo.doe7@mail.example.com": True, "+1 (017) 555-7713": True, "10.1.2.3": True,
    "2024-02-29": True, "31.12.1999": True, "DE89 3704 0044 0532 0130 00": True, "123-45-6789": True, "254a3ed195c502ef96b5857aa82e5fbcfb6b6856": True,
    "(555) 123-4567": True, "555-123-4567": True, "1-555-123-4567": True, "555.123.4567": True, "030 1234567": True, "(020) 7946 0958": True,
    "06 12 34 56 78": True, "01/25/2024": True, "13/25/2024": False, "02/30/2024": False, "0.123 45678": False,
    "2024-13-01": False, "999.1.1.1": False, "version 2.0.": False, "DE88 3704 0044 0532 0130 00": False, "666-45-6789": False,
}


@pytest.mark.parametrize("value", PERSONAL)
def test_pseudonyms_keep_the_format(value):
    text, found = pseudonyms.replace_personal(f"see {value} and {value}!", b"key")
    first, second = text[4:-1].split(" and ")
    assert first == second and (first != value) == PERSONAL[value] and found == 2 * PERSONAL[value]
    if "@" not in value and value != "10.1.2.3":
        assert [c.isdigit() for c in first if not c.isalpha()] and len(first) == len(value)


def test_iban_before_capitals():
    # Made-up numbers of valid form.
    iban, card = "ES91 2100 0418 4502 0005 1332", "4111 1111 1111 1111"
    alone, other = (pseudonyms.replace_personal(value, b"key")[0] for value in (iban, card))
    for rest, replaced in ((" BIC CAIXESBB", " BIC CAIXESBB"), (" BANK", " BANK"), (f" {card}", f" {other}")):
        text, found = pseudonyms.replace_personal(iban + rest, b"key")
        assert text == alone + replaced and found == 1 + (rest != replaced)


def test_secrets_of_any_length():
    # Made-up key.
    for length in (32, 128, 129, 1000):
        value = ("0f3" * length)[:length]
        text, found = pseudonyms.replace_personal(f"key {value} end", b"key")
        assert found == 1 and len(text) == length + 8 and value not in text


def test_dates_stay_different():
    days = [f"{m:02}/{d:02}/2024" for m in range(1, 13) for d in range(1, 29)]
    assert len({pseudonyms.day(value, b"key") for value in days}) == len(days)


def test_permutation_hits_every_number_once():
    for size in (1, 2, 10, 77, 1000):
        assert sorted(pseudonyms.permute(i, size, b"key", "test") for i in range(size)) == list(range(size))


def test_valid_numbers_stay_valid():
    card = pseudonyms.account("4111111111111111", b"key")
    assert pseudonyms.luhn_digit(card[:-1]) == int(card[-1])
    iban = pseudonyms.iban("DE89370400440532013000", b"key")
    assert pseudonyms.iban_digits(iban[:2], iban[4:]) == iban[2:4]


def test_null_text_keeps_its_row(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6)], "doc_id long, text string, other int")
    assert sorted(pseudonyms.pseudonymize_documents(docs, "k").collect()) == [(1, None, 5, 0), (2, "", 6, 0)]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="home comments-open"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies on this site and on the others that are in the same group of sites.</div>%s
<div id="comments"><p>This is the best of all the texts that I have read on this site in the last year.</p></div>
<form>Your name and the address that you have <input></form><footer>&copy; us</footer><script>var a = "</p>";</script></body></html>"""
BODY = """<h2>Title</h2><p>This is the first paragraph of the text &amp; it has many of the words that are in the list.</p>
<p>Short<br>one.<p>And this is the second paragraph, which was also long enough to be decided on by the words in it.</p>"""
TEXT = ("Title\nThis is the first paragraph of the text & it has many of the words that are in the list.\nShort one.\n"
        "And this is the second paragraph, which was also long enough to be decided on by the words in it.")


@pytest.mark.parametrize("wrapper", ["<article>%s</article>", "<div class='post has-sidebar'>%s</div>", "<main><nav><a>x</a></nav>%s</main>"])
def test_main_text_of_a_page(wrapper):
    assert main_text.main_text(PAGE % (wrapper % BODY)) == TEXT


def test_odd_pages(spark):
    pages = [(1, None, ""), (2, "", ""), (3, "just text", "just text"), (4, "<p>a<p>b &lt;c", "a\nb <c"), (5, "<article>" + "<div>" * 3000 + "x", "x")]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = main_text.extract_pages(df).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in found} == {i: (text, len(text)) for i, _, text in pages}


@pytest.mark.parametrize("paragraphs", [
    ["A short page.", "It has two paragraphs."],
    ["Это первый абзац страницы, и он достаточно длинный, чтобы его слова могли решить, является ли он текстом статьи.", "Второй абзац."]])
@pytest.mark.parametrize("links", ["", "<div><a href='/'>Start</a> <a href='/all'>All pages</a></div>"])
def test_pages_without_an_article_element(paragraphs, links):
    body = "".join(f"<div><p>{text}</p></div>" for text in paragraphs)
    page = f"<html><body><nav><a href='/'>Home</a></nav>{links}{body}<footer>All rights reserved</footer></body></html>"
    assert main_text.main_text(page) == "\n".join(paragraphs)


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<span>", ""])
def test_head_without_an_end(start):
    assert main_text.main_text(f"<html><head><title>T</title>\n<meta charset='utf-8'><style>p {{}}</style>{start}Some text") == "Some text"


@pytest.mark.parametrize("page, text", [
    ("<article class='post category-social'><p>Any text.</p></article>", "Any text."),
    ("<article class='post social'><p>Any text.</p><article class='comment'><p>I agree.</p></article></article>", "Any text."),
    ("<div class='post tag-share'><p>Any text.</p></div>", "Any text."),
    ("<article><h1><a href='/1'>Headline</a></h1><p>Any text.</p><p><a href='/2'>All of a paragraph</a></p><p>More.</p></article>",
     "Headline\nAny text.\nAll of a paragraph\nMore."),
    ("<article><p>Any text.</p><ul><li><a href='/1'>One</a><li><a href='/2'>Two</a></ul></article>", "Any text."),
    ("<article><p>Any text.<p class='advert'>Buy<br>this!<p>More.</p></article>", "Any text.\nMore."),
    ("<article><p>Any text.</p><p class='advert'>Buy!</p>More.</article>", "Any text.\nMore.")])
def test_parts_of_an_article(page, text):
    assert main_text.main_text(f"<html><body><nav><a href='/'>Home</a></nav>{page}<footer>Us</footer></body></html>") == text


def test_pages_that_are_missing_or_repeated(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, "<p>a")], "page_id long, html string")
    assert [r.text for r in main_text.extract_pages(pages).collect()] == ["a"] * 3
    assert main_text.extract_pages(pages.limit(0)).isEmpty()
