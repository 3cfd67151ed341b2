"""Jobs: compositions of operators over the tables of a data folder."""
