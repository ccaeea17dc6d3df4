SELECT DISTINCT QualifiedApiName AS Api, Label FROM entity_definitions
