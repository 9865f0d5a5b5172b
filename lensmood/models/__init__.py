"""Models and the two interfaces through which jobs use them.

A labeller takes rows with `content_bytes` and adds two columns: `scores`, an array of (`name`,
`confidence` from 0 to 100), and `error`, the failure reason for rows without scores.

A scorer takes rows with a unique `tweet_id` and a non-empty `tweet` and adds `scores`: a struct of
`positive`, `negative`, `neutral` and `mixed`, which sum to 1.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Labeller = Callable[[DataFrame], DataFrame]
Scorer = Callable[[DataFrame], DataFrame]
