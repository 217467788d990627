"""Writes small .xlsx files for the workbook tests, with zipfile and plain XML."""

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "shared":
        if value[1] not in shared:
            shared.append(value[1])
        return f'<c r="{ref}" t="s"><v>{shared.index(value[1])}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def workbook(rows, date1904=False, second_sheet=None):
    """Bytes of a workbook whose first sheet holds rows (lists of cell values).

    A cell value is None (absent), a number, text, or ("shared", text) for a
    shared-string cell.
    """
    shared = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{_col(c)}{r}", v, shared) for c, v in enumerate(row))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sheets = '<sheet name="Data" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
    if second_sheet is not None:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
    wb = f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}<sheets>{sheets}</sheets></workbook>'
    rel_xml = f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rel_xml)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{NS}">{items}</sst>')
        if second_sheet is not None:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{NS}"><sheetData><row r="1">{_cell("A1", second_sheet, [])}</row></sheetData></worksheet>')
    return buf.getvalue()
