"""Odd documents that tests build; every name, number and text is made up."""

LINE = "Every visitor signs the book at the north gate before sunrise on market days. "
STORY = " ".join(f"word{i} stands here" for i in range(60))

#: Made-up rows: copies, near copies, nulls, repeated rows, odd white space, and a long text.
ROWS = [
    (1, STORY), (2, STORY.replace("word30", "other")), (3, STORY.upper()), (4, "  " + STORY.replace(" ", "\n")),
    (5, LINE + "One more thing."), (6, "It began. " + LINE + "It ended."), (6, "It began. " + LINE + "It ended."),
    (7, ""), (8, None), (None, "no id here"), (None, None), (9, "two words"), (10, "two\twords"), (11, "a"),
    (12, "mail ann.lee@example.com or +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.255 and 10.0.0.256"),
    (13, "zero \x00 byte, é ü 漢字 \U0001f600, <|endoftext|> and  two   spaces \n\n end "), (14, "ha " * 400), (15, LINE * 3),
    (16, " ".join(str(i * i) for i in range(2_000))),
]
