"""DataFrame-in, DataFrame-out operators: counting, ranking, boards, messages."""
