"""Reading exports, the layered warehouse and where jobs keep their files."""
