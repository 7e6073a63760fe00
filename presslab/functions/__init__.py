"""Column expressions shared by the jobs: tokenizers, substring counts and date parsing."""
