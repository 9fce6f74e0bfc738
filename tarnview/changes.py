"""Row kinds and metadata column names for changelog records."""

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"

#: One of the four row kinds above.
KIND = "_kind"
#: The table version that a row belongs to.
VERSION = "_version"
#: Sequence number of the change in its source, such as a log position.
SEQ = "_seq"
#: Time the row arrived in the lake, in epoch microseconds.
AT = "_at"
