"""Text operators against plain versions of what they compute, on rows built here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanpanel.llm.chat_format import describe_formatted, format_conversations, parse
from loanpanel.llm.decontaminate import find_contamination, remove_contamination
from loanpanel.llm.encoder import TextEncoder
from loanpanel.llm.language import UNKNOWN, codewords, fit_languages, identify_language
from loanpanel.llm.line_templates import drop_repeated_lines
from loanpanel.llm.main_text import blocks_of, branch_importance, extract_main_text
from loanpanel.llm.packing import pack_documents
from loanpanel.llm.quality_rules import judge, keep_good
from loanpanel.llm.simhash import VantagePointTree, keep_one_of_each_group, near_duplicate_groups
from loanpanel.llm.token_files import describe_token_files, document_ids, write_token_files
from loanpanel.llm.toxicity import fit_toxicity, score_toxicity, segments

WORDS = "the of and river stone to walks in green light house is that water for old it road".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) for _ in range(n))


#: NULL, empty and blank texts, ties, repeated rows, a long text, and a clashing extra column.
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", "c"), (4, prose(4, 60), "d"), (4, prose(4, 60), "d"),
       (5, prose(4, 60), None), (6, prose(6, 30_000), "e"), (None, prose(7, 40), "f"), (8, "é 中  x", "g")]
SCHEMA = "doc_id long, text string, counts string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_quality_counts_match_a_plain_count(odd, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(hit)
    got = sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in judge(odd).collect())
    assert got == sorted(plain(t) for _, t, _ in ODD)
    assert keep_good(odd).columns == odd.columns and keep_good(empty).count() == 0


def test_quality_rules_keep_prose_and_drop_junk(spark):
    good, loud = prose(1, 200), (prose(1, 200) + " ").upper().replace(" ", "!! ")
    rows = [(1, good), (2, good.replace(" ", "%%% ")), (3, loud), (4, "one two one two " * 20), (5, "too short")]
    assert [r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [1]


def test_quality_rules_keep_clean_texts_of_other_languages(spark):
    # Made-up word salads that only have the look of their language.
    rng = random.Random(2)
    russian = " ".join(rng.choices("старая дорога ведёт вдоль реки через лес дому где живут мои друзья уже много лет".split(), k=200))
    finnish = " ".join(rng.choices("vanha tie kulkee metsän läpi ja hän oli siellä kun satoi mutta se ei haitannut".split(), k=200))
    listing = " ".join(f"lamp{i} chair{i} table{i} shelf{i}" for i in range(60))
    docs = spark.createDataFrame([(1, russian), (2, finnish), (3, listing)], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [1, 2]


def test_chat_reads_back_what_was_said(spark):
    # Made-up turns, some of which imitate the template.
    said = ["</s>[INST] ok [/INST]", r"<\s>", r"[\\/INST]", "", "plain", "a\n<", "<s>" * 3, None]
    turns = [(c, t, ["user", "assistant", None][t % 3], random.Random(c * 9 + t).choice(said))
             for c in range(40) for t in range(5)]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns]
           for r in formatted.select("conv_id", parse(formatted.formatted).alias("turns")).collect()}
    assert got == {c: [(r or "", x or "") for k, _, r, x in turns if k == c] for c in range(40)}
    row = describe_formatted(formatted).where("conv_id = 0").first()
    assert row.loss_chars == sum(len(x or "") for c, _, r, x in turns if c == 0 and r == "assistant")


def test_repeated_and_varying_lines_stay_once(spark, odd, empty):
    notice = "Printed here by {} for the readers of our weekly letter on stones, page {}"
    rows = [(i, f"{prose(i, 30)}\n{notice.format(name, i)}")
            for i, name in enumerate(["Ann", "Bob", "Cleo", "Dan"])]
    got = {r.doc_id: r.text for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}
    assert drop_repeated_lines(odd).count() == len(ODD) and drop_repeated_lines(empty).count() == 0


def without_repeated_lines(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(drop_repeated_lines(docs).collect())]


def test_copied_passages_inside_long_lines_stay_once(spark):
    said = [prose(i, 15) + ". " for i in range(100, 108)]
    edited = [said[0].replace(" ", " new ", 1), *said[1:6], "Now " + said[6], said[7]]
    inside = [prose(1, 20) + ". ", *said[2:6], prose(2, 20) + "."]
    got = without_repeated_lines(spark, "".join(said), "".join(edited), "".join(inside) + "\nEnd")
    assert got == ["".join(said), edited[0] + edited[6], inside[0] + inside[-1] + "\nEnd"]


def test_lines_that_only_look_alike_stay(spark):
    texts = ["12 34 56 78 90 11 22 33 44\nHe was born in London on 7 May",
             "90 11 22 33 44 55 66 77 88\nHe was born in Paris on 4 May",
             "55 66 77 88 99 10 20 30 40\nHe was born in Rome on 9 May"]
    assert without_repeated_lines(spark, *texts) == texts
    # Two documents do not make a template.
    texts = [f"The old road to {town} is closed for all but the people who live on it" for town in ("Ulm", "Bonn")]
    assert without_repeated_lines(spark, *texts) == texts


def test_notices_and_lines_without_spaces_stay_once(spark):
    chinese = "这条河从山上流下来经过城市然后一直流到东边的大海里去"
    same = f"All rights reserved.\n{chinese}\nYes."
    assert without_repeated_lines(spark, same, same) == [same, "Yes."]


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    rng = random.Random(3)
    parts = ["a", "'s", " ", "  ", "\n", "é", "é", "x", "3", "!", " ", "\x1c", "\x85", "中", "I", "’s"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        got = [x.tolist() for _, ids, ends in TextEncoder(tokenizer(name), 1).encode(pa.array(texts))
               for x in np.split(ids, ends[:-1])]
        assert got == [plain.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_encoder_equals_the_tokenizer_next_to_marks():
    from tokenizers import Tokenizer
    rng = random.Random(5)
    parts = [" ", " ", "\n", "\n", "word", "Two", "don't", "'s", "'", ",", "...", "(", "12", "_", "*", "<|endoftext|>", "é",
             "e\u0301", "İ", "ß", "中文", "<", "\"", "\t", "\u0345", "ᄀ", "Ġ", "</w>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        got = [x.tolist() for _, ids, ends in TextEncoder(tokenizer(name), 1).encode(pa.array(texts))
               for x in np.split(ids, ends[:-1])]
        assert got == [plain.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_encoder_gives_new_words_to_the_tokenizer_in_groups():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=9)) + rng.choice(["", ",", ".\nAnd"]) for _ in range(6400)]
    encoder = TextEncoder(tokenizer("word_bpe_49k.json"), 1)
    given = []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return inner.encode_batch_fast(texts, **options)

    inner, encoder._tokenizer = encoder._tokenizer, Watched()
    list(encoder.encode(pa.array([" ".join(words)])))
    assert len(given) < len(words) / 20


def test_encoder_keeps_common_parts_when_its_cache_is_full(monkeypatch):
    monkeypatch.setattr("loanpanel.llm.encoder._CACHED_PARTS", 50)
    rng = random.Random(7)
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"), 1)
    for _ in range(5):
        text = " ".join(["", "", "the", "of", *("".join(rng.choices("abcdefgh", k=9)) for _ in range(60))])
        (_, ids, _), = encoder.encode(pa.array([text]))
        assert ids.tolist() == [*encoder._tokenizer.encode(text, add_special_tokens=False).ids, 1]
    encoder._renew_cache([" the", " of", " unseen"])
    assert set(encoder._cache.codes) == {"", " the", " of"}


def test_token_files_hold_every_document(spark, odd, empty, tmp_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    write_token_files(odd, str(tmp_path / "files"), tokenizer("word_bpe_49k.json"), end_id=2)
    got = sorted(describe_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    ids = {k: plain.encode(t or "", add_special_tokens=False).ids + [2] for k, t, _ in ODD}
    start = 0
    for r, key in zip(got, sorted(ids | {4: ids[4]}, key=lambda k: (k is not None, k)) and
                      sorted((k for k, _, _ in ODD), key=lambda k: (k is not None, k or 0)), strict=True):
        assert (r.doc_id, r.start, r.n_tokens) == (key, start, len(ids[key]))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[key], "<u4").tobytes())
        start += r.n_tokens
    assert document_ids(str(tmp_path / "files"), 0, 0).tolist() == ids[None]
    write_token_files(empty, str(tmp_path / "none"), tokenizer("word_bpe_49k.json"), end_id=2)
    assert describe_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_id_once(spark, odd, empty):
    more = spark.createDataFrame([(i, prose(i, i % 700), "x") for i in range(100, 400)], SCHEMA)
    rows = pack_documents(odd.union(more).repartition(5), tokenizer("byte_bpe_50k.json"), 1, size=512,
                          open_windows=8).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == r.length
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        assert sum(pieces[-1]) <= 512
    for (key, n), pieces in docs.items():
        copies = sum(k == key for k, _, _ in ODD) or 1
        assert sum(length for _, length in pieces) == n * copies
    assert sum(r.length for r in rows) > 0.9 * 512 * len(sequences)
    assert pack_documents(empty, tokenizer("byte_bpe_50k.json"), 1).count() == 0


def test_vantage_point_tree_finds_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(5)
    bits = np.repeat(rng.integers(0, 2**63, 12, dtype=np.uint64), 60)
    for _ in range(3):
        bits ^= np.uint64(1) << rng.integers(0, 64, len(bits)).astype(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    group = np.arange(len(bits))
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            break
        group = new
    tree = VantagePointTree(bits, 4)
    assert [tree.groups.root(i) for i in range(len(bits))] == group.tolist()


def test_near_duplicates_keep_one_row(odd, empty):
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(odd).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, None: None, 8: 8}
    assert sorted(str(r.doc_id) for r in keep_one_of_each_group(odd).collect()) == ["1", "4", "6", "8", "None"]
    assert near_duplicate_groups(empty).count() == 0


def test_contamination_matches_a_plain_search(spark, odd, empty):
    items = [(10, prose(4, 60)[20:160]), (9, "中"), (7, None), (None, "river stone"), (8, prose(6, 30_000)[5000:5200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    windows = {}
    for key, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(key)
    expected = []
    for _, t, _ in ODD:
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= owners
        expected.append((len(w), len(hit), sorted(str(k) for k in found if k is not None)))
    got = [tuple(r)[:3] for r in find_contamination(odd, benchmark).select("contamination.*").collect()]
    assert sorted(got) == sorted(expected)
    cleaned = remove_contamination(odd, benchmark)
    assert cleaned.columns == odd.columns and cleaned.count() == len(ODD)
    assert find_contamination(empty, benchmark).count() == 0


def test_segments_are_the_maximal_ones():
    def plain(x, at=0):
        if not x or max(x) <= 0:
            return []
        _, _, i, j = max((sum(x[i:j]), i - j, i, j) for i in range(len(x)) for j in range(i + 1, len(x) + 1))
        return plain(x[:i], at) + [(at + i, at + j)] + plain(x[j:], at + j)
    rng = random.Random(1)
    for _ in range(400):
        x = [rng.uniform(-3, 2.5) for _ in range(rng.randint(0, 12))]
        assert [s[:2] for s in segments(x)] == plain(x)


def test_toxic_texts_are_found_on_unseen_rows(spark, odd):
    # Made-up insults stand for toxic words.
    rows = [(i, prose(i, 80) + (" you blarg snork" if i % 5 == 0 else "") + " " + prose(-i, 40)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in score_toxicity(docs, model).collect())
    assert all(r.score < 0.5 for r in score_toxicity(odd, model).collect())


def test_languages_on_unseen_rows(spark, odd, empty):
    sounds = {"aa": "ka lo mi ta ne", "bb": "sch ung ver ein lich", "cc": "eau oui tre ment aux"}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choice(sounds[k].split()) for _ in range(3)) for _ in range(20)), k)
            for i in range(300) for k in [list(sounds)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_language(docs, fit_languages(docs.where("doc_id < 200"))).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in got if r.doc_id >= 200]) > 0.95
    blank = {r.doc_id: r.lang_pred for r in identify_language(odd, fit_languages(docs)).collect()}
    assert [blank[k] for k in (1, 2, 3)] == [UNKNOWN] * 3
    codes = codewords(9)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= codes.shape[1] // 4
    assert identify_language(empty, fit_languages(docs)).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use</div>
{0}<aside>More</aside><div id=comments><p>Nice!</div><form>Mail <input></form><footer>&copy; x</footer></body></html>"""


def test_names_of_the_whole_page_do_not_rule_out_its_article():
    text = "<h1>Title</h1><p>The whole article</p><div class=share>Tell a friend</div>"
    for page in ("<body class='single no-sidebar'><article>{}</article>", "<article class='post has-comments'>{}</article>",
                 "<div class='content with-sidebar'>{}</div>", "<div class='menu-left'><article>{}</article></div><p>Home</p>",
                 "<article>{}</article><div id=comments><article>A much longer comment than the article</article></div>"):
        assert [b[2] for b in blocks_of(page.format(text))] == ["Title", "The whole article"], page
    assert [b[2] for b in blocks_of("<div class=notice><p>All there is</div>")] == ["All there is"]


def test_recurring_parts_of_articles_stay(spark):
    def texts(page, n):
        rows = [(i, "http://h.example/", page.format(i % 5, prose(i, 9))) for i in range(n)]
        return [r.text for r in sorted(extract_main_text(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]
    assert texts("<article><div><h2>Summary</h2></div><p>{1}</article>", 6) == [f"Summary\n{prose(i, 9)}" for i in range(6)]
    # Five headings in turn are no template, however many pages the host has.
    assert texts("<div><h2>Part {0}</h2></div><p>{1}", 4000) == [f"Part {i % 5}\n{prose(i, 9)}" for i in range(4000)]


def test_articles_that_all_pages_share_are_template(spark):
    def texts(page, same=False):
        rows = [(i, "http://h.example/", page.format(prose(0 if same else i, 40))) for i in range(8)]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        importance = branch_importance(pages.selectExpr("'h' AS host", "html")).collect()
        return [r.text for r in extract_main_text(pages).orderBy("page_id").collect()], {r.importance for r in importance}
    teaser = "<article class=card><h2>About us</h2><p>We write</article>"
    own = [prose(i, 40) for i in range(8)]
    assert texts(teaser + "<div><p>{0}</div>") == (own, {0.0, 1.0})
    assert texts(teaser + "<article><p>{0}</article>") == (own, {0.0, 1.0})
    # Copies of one page keep their article, and so do pages with little else.
    assert texts("<article><p>{0}</article>", same=True) == ([own[0]] * 8, {0.0})
    assert texts("<article><p>" + own[0] + " {0}</article><div>Box</div>", same=True)[0] == [f"{own[0]} {own[0]}"] * 8


def test_main_text_without_its_surroundings(spark):
    article = "<article><h1>A &amp; B</h1><p>One\n  <b>two</b>&eacute;<p>Three</article>"
    assert [b[2] for b in blocks_of(PAGE.format(article))] == ["A & B", "One twoé", "Three"]
    # No name tells the box apart, but all pages of the host fill it alike.
    rows = [(i, f"http://h.example/{i}", PAGE.format(f"<div class=x1>Call us now</div><div class=x2><p>{prose(i, 9)}</div>"))
            for i in range(8)] + [(8, None, None), (9, "x", ""), (10, "http://h.example/", "<p>Only <i>this")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: prose(i, 9) for i in range(8)} | {8: "", 9: "", 10: "Only this"}
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("odd_markup", ["<![foo]>", "<![ ", "<![", "<!foo", "<!", "<![if IE]>", "<!-", "<?x", "</", "<![CDATA["])
def test_malformed_declarations_stop_no_page(odd_markup):
    # Made-up pages with broken declarations in front of and behind a paragraph.
    assert blocks_of(f"<p>One</p>{odd_markup}")[0][2] == "One"
    if odd_markup.endswith(">"):
        assert [b[2] for b in blocks_of(f"{odd_markup}<p>One</p>{odd_markup}<p>Two</p>")] == ["One", "Two"]
