"""The lake's medallion layers: raw Bronze, cleaned Silver and the Gold marts."""
