"""Operations on staged batches: preview a merge, run it, or recover an interrupted one."""
