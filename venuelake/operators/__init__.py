"""Schema-agnostic DataFrame operators the jobs are composed from."""
