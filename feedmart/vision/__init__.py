"""Discovery, decoding and labelling of the images attached to messages."""
