"""Skip collecting tests that need tokenizer files when TOKENIZER_DIR is not set."""

import os

collect_ignore = (
    []
    if "TOKENIZER_DIR" in os.environ
    else ["test_pieces.py", "test_pipeline.py", "test_token_counts.py"]
)
