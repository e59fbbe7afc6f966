"""Writers: table creation, staging appends, atomic report replacement and text export."""
