"""Distributed training of linear support vector machines on sharded examples."""
