"""Rows (doc_id, text, lang, source) that documents tables hold now and then; all made up."""

ODD = [
    (1000, None, None, None), (1001, "", "en", "a"), (1002, " \n\t ", "en", "a"), (1003, "word", None, "a"), (1004, "12 34 !!", "en", None),
    (1005, "same text twice here", "en", "b"), (1006, "same text twice here", "en", "b"),
]
