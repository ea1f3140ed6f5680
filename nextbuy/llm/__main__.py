"""``python -m nextbuy.llm JOB DATA_DIR``: one subcommand per corpus job."""

from __future__ import annotations

from nextbuy.cli import CommandLine
from nextbuy.llm import cleaning, jobs

COMMAND_LINE = CommandLine(
    "nextbuy.llm",
    "Deduplicate, filter, mix and pack a text corpus on Spark.",
    modules=[jobs, cleaning],
    options={
        "output": {"help": "folder that the job writes its files to"},
        "model_dir": {
            "help": "folder of a saved model to use, instead of learning from labels"
        },
        "save_model": {"help": "folder to save the model to"},
        "tokenizer": {"help": "tokenizer file; by default one in TOKENIZER_DIR"},
        "tokenizers": {
            "nargs": 2,
            "help": "two tokenizer files; by default in TOKENIZER_DIR",
        },
        "min_words": {"type": int, "help": "least length of a periodic run"},
        "min_repeats": {"type": int, "help": "least number of periods in a run"},
        "mask": {"help": "text that takes the place of a secret"},
        "similarity": {"type": float, "help": "least similarity of near duplicates"},
        "cell_size": {"type": int, "help": "vectors per cell"},
        "n_probes": {"type": int, "help": "cells that each vector joins"},
        "exact": {
            "action": "store_true",
            "help": "visit every cell that may hold a link",
        },
        "max_examples": {
            "type": int,
            "help": "most confirmed, and most unlabelled, examples",
        },
        "min_bytes": {"type": int, "help": "least length of a repeated passage"},
        "sequence_length": {"type": int, "help": "tokens per training sequence"},
        "weights": {
            "type": float,
            "nargs": "+",
            "help": "repeated over the sources by name",
        },
        "total_share": {
            "type": float,
            "help": "size of the mix, as a multiple of the corpus",
        },
        "max_epochs": {"type": int, "help": "how often a source may be read"},
    },
)

if __name__ == "__main__":
    COMMAND_LINE.main()
