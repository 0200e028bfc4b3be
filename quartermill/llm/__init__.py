"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Every operator follows these conventions unless its docstring says otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD. Text is never truncated.
- An empty input produces an empty result with the usual schema.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An output column replaces
  any input column of the same name; no other name collisions are possible.
- Results do not depend on how the input is ordered or partitioned.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""

from quartermill.functions.shipping import register_module_by_value

register_module_by_value(__name__)
