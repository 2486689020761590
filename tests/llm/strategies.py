"""Hypothesis strategies shared by the tests for both tokenizers."""

from hypothesis import strategies as st

_FRAGMENTS = [
    *" ;  ;\n;\t; ; ;　;\x85;\x1f;́;'s;'S;'ll;';.;,;!;|;<;1;23".split(";"),
    *"a aa the The É é ß ÿ × Σ İ 中 😀 <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
]

# Batches of texts that densely mix whitespace, contractions, punctuation and special tokens.
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    min_size=1,
)
