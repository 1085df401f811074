"""Per-text functions against direct definitions.  All names, secrets and numbers are made up for the tests."""

import base64
import gzip
import itertools
import os
import re
from urllib.parse import quote

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipewise.llm import bpe, markov, near_duplicates, pii, secret_scan, toxicity, warc

KEY = "token=abcdef123456"


@pytest.fixture(scope="module")
def encoder():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return bpe.Encoder(bpe.Merges(ranks)), known, bpe.by_id(ranks)


@settings(max_examples=200, deadline=None)
@given(text=st.one_of(st.text(max_size=80), st.text("abt he'\n 1²é ", max_size=60)))
def test_bpe_equals_the_known_encoder_and_decodes(encoder, text):
    own, known, tokens = encoder
    ids = np.frombuffer(own.encode(text), "<u4")
    assert ids.tolist() == known.encode_ordinary(text)
    assert "".join(bpe.decode_stream(ids, tokens, block=2)) == text


def test_secrets_in_nested_layers_map_to_their_place():
    inner = base64.b64encode(gzip.compress(KEY.encode())).decode()
    text = f"see {quote('x ' + KEY, safe='')} and {inner} end"
    plain, spans = secret_scan.find(text)
    assert plain == []
    found = [text[s:e] for _, s, e in spans]
    assert found == [quote(KEY, safe=""), inner]


@pytest.mark.parametrize("text, secret", [
    ("my password%3D hunter2222, ok", "password%3D hunter2222"),
    (r"a token\u003d abcdefgh1 b", r"token\u003d abcdefgh1"),
    ("{&#34;password&#34;: &#34;hunter2222&#34;}", "password&#34;: &#34;hunter2222"),
    ("{&quot;password&quot;: &quot;hunter2222&quot;}", "password&quot;: &quot;hunter2222"),
    (r'"{\"password\": \"hunter2222\"}"', r'password\": \"hunter2222'),
    ("?a=1&token;%3Dabcdefgh1&secret%3D abcdefgh1", "secret%3D abcdefgh1"),
    ("é%20%74%6Fken%253D abcdefgh1%20é", "%74%6Fken%253D abcdefgh1"),
])
def test_escaped_assignments_with_blanks_are_found_at_their_place(text, secret):
    assert [text[s:e] for _, s, e in secret_scan.find(text)[1]] == [secret]


def test_each_copy_of_an_encoded_secret_is_found():
    coded = base64.b64encode(f"my {KEY}".encode()).decode()
    assert len(secret_scan.find(f"{coded} and {coded}")[1]) == 2


def wrapped(raw, width, gap="\n"):
    coded = base64.b64encode(raw).decode()
    return gap.join(coded[i:i + width] for i in range(0, len(coded), width))


NOISE = " ".join(f"{i * 7919 % 1009:x}" for i in range(300))  # hardly compressible words


@pytest.mark.parametrize("gap", ["\n", "\r\n  ", r"\n"])
@pytest.mark.parametrize("width", [64, 76])
def test_wrapped_base64_is_read_as_one(width, gap):
    packed = wrapped(gzip.compress(f"{NOISE} {KEY}".encode()), width, gap)
    text = f"-----BEGIN CERTIFICATE-----{gap}{packed}{gap}so it ends"
    assert [text[s:e] for _, s, e in secret_scan.find(text)[1]] == [packed]
    plain = wrapped(b"x" * 41 + b" " + KEY.encode() + b" " * 30, width, gap)  # the secret crosses a line end
    (_, s, e), = secret_scan.find(plain)[1]
    assert s == 56 and gap in plain[s:e]


@pytest.mark.parametrize("raw", [
    b"\x01 " + KEY.encode(), b"caf\xe9 " + KEY.encode(), gzip.compress(b"\x00\xff " + KEY.encode()),
    gzip.compress(b"first member") + gzip.compress(KEY.encode()), gzip.compress(KEY.encode() + NOISE.encode())[:-40],
])
def test_layers_with_odd_bytes_members_or_ends_are_scanned(raw):
    assert [k for k, _, _ in secret_scan.find(base64.b64encode(raw).decode())[1]] == ["assign"]


@pytest.mark.parametrize("before", [0, 199_990, 399_995, 900_000])
def test_layers_larger_than_a_block_are_scanned_to_the_end(before):
    inner = base64.b64encode(gzip.compress(KEY.encode())).decode()
    coded = base64.b64encode(gzip.compress(b". " * (before // 2) + inner.encode() + b" ." * 100_000)).decode()
    assert secret_scan.find(coded, most=200_000)[1] == [("assign", 0, len(coded))]


def test_secret_scan_ends_on_layers_that_repeat():
    text = "%2525252541" * 3 + " " + base64.b64encode(b"plain words only, nothing else").decode()
    assert secret_scan.find(text) == ([], []) and secret_scan.find(None) == ([], [])


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(max_examples=300, deadline=None)
@given(text=st.text("a1.@_ +-25é", max_size=40))
def test_plain_personal_data_equals_the_patterns(text):
    want = [("email", *m.span()) for m in EMAIL.finditer(text)]
    want += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    got = [s for s in pii.plain(text) if s[0] in ("email", "ip")]
    assert got == sorted(want, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_span_classifier_trusts_labelers_that_agree():
    counts = {("phone", 1, 1, 1, 1): 200, ("phone", 0, -1, 0, 0): 200, ("phone", 1, -1, -1, 1): 40, ("phone", 0, -1, -1, 0): 40}
    model = pii.learn(counts)
    assert model.probability("phone", (1, -1, -1, 1)) > 0.9 > 0.1 > model.probability("phone", (0, -1, 0, 0))


def test_lexicon_folds_disguises_and_respects_exceptions():
    automaton = toxicity.Lexicon({"idiot": 2.0}, ["idiot box"]).automaton()
    found = lambda t: len(toxicity.hits(automaton, toxicity.fold(t)))
    assert found("You 1d10t!") == found("іdiot") == found("IDIOTS") == 1
    assert found("the idiot box") == found("a patriot") == found("") == found(None) == 0


def test_forward_recursion_sums_over_all_paths_and_training_helps():
    model = markov.first_model(4, 3)
    text = np.array([0, 2, 1, 3], "<u2")
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        total += p
    (_, lengths, block), = markov._batches([text.tobytes()])
    assert model.forward(lengths, block)[0] == pytest.approx(np.log10(total), abs=1e-4)
    starts, moves, emitted, _ = model.expected(lengths, block)
    assert starts.sum() == pytest.approx(1, abs=1e-4) and moves.sum() == pytest.approx(3, abs=1e-4)
    assert emitted.sum(axis=1) == pytest.approx([1, 1, 1, 1], abs=1e-4)


@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    merged = warc.merge_runs([sorted((x,) for x in run) for run in runs], key=lambda row: row)
    assert list(merged) == sorted((x,) for run in runs for x in run)


def test_exact_verification_equals_set_similarity():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 12, 10).astype("uint64")) for _ in range(40)]
    want = [[len({*a} & {*b}) >= 0.8 * len({*a} | {*b}) for b in sets] for a in sets]
    assert (near_duplicates.similar(sets) == np.array(want)).all()


def test_long_runs_are_written_within_the_lookahead():
    runs = bpe.Transducer(bpe.Merges({b"a" * 2 ** k: k for k in range(8)}))
    written = list(runs.stream(b"a" * runs.lookahead for _ in range(20)))
    assert len(written) == 20 and all(written) and b"".join(written) == runs.encode(b"a" * runs.lookahead * 20)


@pytest.mark.parametrize("word", ["mor​on", "m.o.r.o.n", "mórön", "\U0001d426\U0001d428\U0001d42b\U0001d428\U0001d427", "M0R0N", "ｍoron"])
def test_disguised_words_are_folded_alike(word):
    assert toxicity.fold(f"you {word}!") == " you moron "
