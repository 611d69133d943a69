"""The jobs that move data from landing through bronze to silver."""
