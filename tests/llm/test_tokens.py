"""Token ids against an unmodified tokenizer of the same vocabulary file.  All texts are made up."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tickerpulse.llm.packing import VOCABULARY_FILE
from tickerpulse.llm.tokens import byte_tokenizer


def test_ids_of_odd_white_space_and_special_names():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    draw = random.Random(4)
    parts = [*" \n\t\r\x0b\x0c\x85  　ab1'.,é日🙂", "'s", "'ll", "<|endoftext|>", " the"]
    texts = ["", "  \n x", "x" * 20_000, " " * 20_000] + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(5000)]
    plain = Tokenizer.from_file(path)
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert byte_tokenizer(path).encode(texts) == expected
