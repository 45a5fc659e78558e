"""Table-agnostic DataFrame operators used by the cleaning jobs and analyses."""

from grantlens.operators.dedup import keep_first
from grantlens.operators.rolling import centred_mean
from grantlens.operators.shares import running_sum, share_of_total
from grantlens.operators.topk import keep_top_groups, top_k, top_k_per_group, with_position

__all__ = [
    "centred_mean",
    "keep_first",
    "keep_top_groups",
    "running_sum",
    "share_of_total",
    "top_k",
    "top_k_per_group",
    "with_position",
]
