"""The two phases of publishing to the PIM.

All values are sent first, so that the associations sent afterwards can reference products created
in the same run.
"""

VALUES = "values"
ASSOCIATIONS = "associations"
PHASES = (VALUES, ASSOCIATIONS)

# Value of the phase column when a full document is sent in a single request.
WHOLE_DOCUMENT = "document"
