"""Context mixing, whose bits are looked up in groups, against one bit at a time."""

import numpy as np
import pyarrow as pa

from tablekit.llm import context_mixing
from tablekit.llm.context_mixing import Mixer, prefix_code
from tablekit.llm.text_arrays import lower_ascii, texts_of


def test_bits_in_groups_give_what_single_bits_give(monkeypatch):
    monkeypatch.setattr(context_mixing, "_STEP", 7)  # so that groups are cut
    texts = texts_of(pa.array(["The cat sat on the mat, the unusually long-tailed cat.", None, "x", "mats  and\tcats ü"]))
    code = prefix_code(1.0 + np.bincount(lower_ascii(texts.data), minlength=256))
    random = np.random.default_rng(5)
    odds = random.normal(size=(context_mixing._PREDICTORS, context_mixing._SIZE)).astype(np.float32)
    mixer = Mixer(code, odds, random.uniform(0, 1, (context_mixing._PREDICTORS, context_mixing._GATES)).astype(np.float32))

    symbols = context_mixing._symbols(texts)
    ((data, slots, places),) = context_mixing._pieces(symbols)
    words, slopes, log = [], np.zeros((context_mixing._GATES, context_mixing._PREDICTORS)), 0.0
    for byte, slot, place in zip(data, slots.T, places):
        for depth in range(code.length[byte]):
            at = code.first[byte] + depth
            gate = place * context_mixing._DEPTHS + min(depth, context_mixing._DEPTHS - 1)
            x = np.array([row[s ^ code.offset[at]] for row, s in zip(odds, slot)], float)
            chance = 1 / (1 + np.exp(-x @ mixer.weights[:, gate]))
            log += np.log(chance if code.value[at] else 1 - chance)
            slopes[gate] += x * (code.value[at] - chance)
        if byte in b" \n":
            words.append(log)
            log = 0.0
    np.testing.assert_allclose(mixer.log_words(symbols), words, rtol=1e-5)
    np.testing.assert_allclose(mixer.errors(texts)[:, :, 0], slopes, atol=1e-4)


def test_bytes_spelt_once_count_as_often_as_they_occur(monkeypatch):
    monkeypatch.setattr(context_mixing, "_SPELT", 7)  # so that they are spelt in parts
    texts = texts_of(pa.array(["The cat sat on the mat, the cat sat.", "the cat sat on the mat", None, "ü x", "The cat"]))
    code = prefix_code(1.0 + np.bincount(lower_ascii(texts.data), minlength=256))
    ((data, slots, _),) = context_mixing._pieces(context_mixing._symbols(texts))
    want = np.zeros((context_mixing._PREDICTORS, context_mixing._SIZE, 2))
    for byte, slot in zip(data, slots.T):
        for at in range(code.first[byte], code.first[byte] + code.length[byte]):
            for row, s in zip(want, slot):
                row[s ^ code.offset[at], code.value[at]] += 1

    found = np.zeros((context_mixing._PREDICTORS, 2 * context_mixing._SIZE))
    keys = (slots.astype(np.uint32) << np.uint32(8)) | data
    context_mixing._tally(code, [keys[:, :20], keys[:, 20:]], found)
    np.testing.assert_array_equal(found.reshape(want.shape), want)
