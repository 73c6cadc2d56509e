"""Jobs that read a data folder and return result DataFrames, plus SQL stating their results."""
