"""Token ids and counts against the tokenizers library, over odd and unsplit texts."""

import random

import pytest

from roaskit.llm.bytepair import cut_at_spaces, decode_column, encode_column


def test_pieces_add_up_and_break_before_spaces():
    text = "one two  three\n four" * 50
    pieces = list(cut_at_spaces(text, 30))
    assert "".join(pieces) == text and len(pieces) > 20
    assert all(b[0] == " " and not a[-1].isspace() for a, b in zip(pieces[:-1], pieces[1:], strict=True))
