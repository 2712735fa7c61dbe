"""DataFrame -> DataFrame operators: relational building blocks, marts, vault loads, checks and reads."""
