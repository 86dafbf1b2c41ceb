"""Samples of characters in texts longer than what is hashed at once, made up for the test."""

import random

from storeledger.llm import decontamination


def test_an_item_is_found_wherever_it_lies():
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    item = letters(60)
    index = decontamination.ItemIndex([(7, item)])
    texts = [letters(decontamination.HASHED_PLACES - before) + item + letters(50) for before in range(0, 70, 5)]
    assert all(index.search([text]) == [[(7, 0)]] for text in texts)
