"""Named queries over a folder of tables, and command-line jobs over text files."""
