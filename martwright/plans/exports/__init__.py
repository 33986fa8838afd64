"""Jobs that validate, load and repair the text files in a landing directory."""
